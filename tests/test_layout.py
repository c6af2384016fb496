"""Tables stored in buckets by user join without a shuffle and give the same reports."""

from __future__ import annotations

import pytest

from ledgerline import schemas
from ledgerline.operators.aggregates import daily_aggregates_span
from ledgerline.operators.valuation import value_operations
from ledgerline.plans.layout_jobs import bucket_by_user
from ledgerline.sources import Ledger, published, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    published.adopt(spark, folder, {name: table_path(sf0001, name) for name in schemas.TABLES})
    bucket_by_user(spark, folder, 8)
    return folder


def test_no_exchange_below_the_join_with_users(spark, sf0001, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As for a table of users that is too large to broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for session in (spark, spark.newSession()):
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            t = Ledger(session, folder)
            valued = value_operations(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim)
            assert "SortMergeJoin" in _plan(valued) and "Exchange hashpartitioning" not in _plan(valued)
        plain = Ledger(spark, sf0001)
        shuffled = value_operations(plain.user_operations, plain.users, plain.currencies_dim, plain.type_opers_dim)
        assert "Exchange hashpartitioning" in _plan(shuffled)
        assert sorted(valued.collect(), key=str) == sorted(shuffled.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_daily_sums_from_buckets(spark, sf0001, folder):
    sums = [sorted(daily_aggregates_span(t.user_operations, t.users, "2026-03-01", "2026-03-28").collect())
            for t in (Ledger(spark, sf0001), Ledger(spark, folder))]
    assert sums[0] == sums[1] != []
