"""Posting rules on a hand-worked ledger, the batch job's store, and the fold's properties."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os
import random
import re
import tempfile
from decimal import Decimal as D
from hypothesis import strategies as st

from ledgerline import schemas
from ledgerline.plans import posting_jobs
from ledgerline.sources import Ledger
from tests.fixtures import dimensions, request_rows, requests_frame


def _money(text):
    return None if text is None else D(text)


def _initial_plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.select("*").explain()
    return text.getvalue()


def test_job_is_resumable_and_idempotent(spark):
    _, _, types, users = dimensions(spark)
    store = tempfile.mkdtemp(prefix="ledger-store-")
    rows = request_rows()
    first = posting_jobs.post_requests(requests_frame(spark, rows[:5]), users, types, store)
    assert first.count() == 5
    everything = posting_jobs.post_requests(requests_frame(spark, rows), users, types, store)
    again = posting_jobs.post_requests(requests_frame(spark, rows), users, types, store)
    clean_store = tempfile.mkdtemp(prefix="ledger-store-")
    clean = posting_jobs.post_requests(requests_frame(spark, rows), users, types, clean_store)
    assert sorted(everything.collect()) == sorted(again.collect()) == sorted(clean.collect())
    for name in ["user_operations", "log_users", "balances"]:
        assert sorted(posting_jobs.stored_table(spark, store, name).collect()) == \
            sorted(posting_jobs.stored_table(spark, clean_store, name).collect())


_user = st.sampled_from([1, 2, 3])
_amount = st.decimals(min_value=-50, max_value=300, places=2, allow_nan=False, allow_infinity=False)
_kind = st.sampled_from([1, 2, 4])


def _posted_in_order(requests, balances, directions):
    """Plain loop over distinct requests in order: (request_id, state, balance before, balance after)."""
    balances, found = dict(balances), []
    for request_id, _, _, user, amount, kind in sorted(set(requests), key=lambda r: (r[1], r[0])):
        before, direction = balances[user], directions[kind]
        moved = before + amount * direction
        if direction == -1 and before < amount:
            found.append((request_id, "denied", before, before))
        elif abs(moved) > D("99999999999999999.99"):
            found.append((request_id, "error", before, None))
        else:
            balances[user] = moved
            found.append((request_id, "executed", before, moved))
    return sorted(found)


def _states(outcomes):
    return sorted((r["request_id"], r["exec_state"], r["balance_before"], r["balance_after"]) for r in outcomes.collect())


_near_limit = st.sampled_from([D("99999999999999999.00"), D("-99999999999999999.00"), D("0.50"), D("-70.00"), D("120.00")])


def test_ingest_rejects_a_file_with_other_types(spark, tmp_path):
    import pytest

    from ledgerline.sources import SchemaMismatch

    wrong = str(tmp_path / "requests.parquet")
    spark.createDataFrame([(1, "2024-01-01", "2024-01-01", 1, 1.5, 1)],
                          "request_id long, dt string, received_at string, id_user long, amount_oper double, "
                          "id_type_oper int").write.parquet(wrong)
    with pytest.raises(SchemaMismatch):
        posting_jobs.ingest_requests(spark, wrong, str(tmp_path / "out"))
    rows = request_rows()
    good = str(tmp_path / "good.parquet")
    requests_frame(spark, rows + rows[:4]).coalesce(1).write.parquet(good)
    stored = posting_jobs.ingest_requests(spark, good, str(tmp_path / "deduped"))
    copies = {r["request_id"]: r["copies"] for r in stored.collect()}
    assert len(copies) == 12 and [copies[i] for i in (1, 2, 3, 4, 5)] == [2, 2, 2, 2, 1]


def test_tables_stored_without_a_defaulted_column(spark, tmp_path):

    folder = str(tmp_path)
    spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "id_user bigint, id_currency int, id_country int") \
        .write.parquet(f"{folder}/users.parquet")
    users = Ledger(spark, folder).users
    assert [(r["id_user"], r["user_balance"]) for r in sorted(users.collect())] == [(1, D("0.00")), (2, D("0.00"))]
    assert users.columns == schemas.USERS.fieldNames()
    spark.createDataFrame([(1, None, 1, 1)], schemas.USERS).write.parquet(f"{folder}/explicit/users.parquet")
    assert Ledger(spark, f"{folder}/explicit").users.first()["user_balance"] is None
