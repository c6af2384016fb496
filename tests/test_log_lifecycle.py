"""The audit log: parsing payloads, migration, partitions, rotation and catch-up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from ledgerline import schemas
from ledgerline.operators import audit_log as A
from ledgerline.plans import log_jobs
from ledgerline.sources import Ledger, SchemaMismatch, published
from tests.fixtures import log_frame


def test_dedupe_and_partitions(spark, tmp_path):
    log = log_frame(spark)
    keyed = A.dedupe_log(log).collect()
    assert len(keyed) == 4 and '{"n":2}' not in {r["Params"] for r in keyed}
    table = str(tmp_path / "log")
    migrated = log_jobs.migrate_log(log, table, view="log_users_keyed")
    assert migrated.count() == 4
    assert spark.table("log_users_keyed").count() == 4
    stats = {r["partition_name"]: (r["row_count"], r["upper_bound"]) for r in A.partition_stats(migrated).collect()}
    assert stats == {"p20240101": (2, dt.datetime(2024, 1, 2)), "p20240102": (1, dt.datetime(2024, 1, 3)),
                     "p20240103": (0, dt.datetime(2024, 1, 4)), "p20240104": (1, dt.datetime(2024, 1, 5))}
    assert A.read_partition(migrated, "p20240101").count() == 2
    for bad in ["P20240101", "p2024010", "p20240230", "x", ""]:
        assert A.read_partition(migrated, bad).count() == 0
    plan = {r["dt_date"].isoformat(): (r["action"], r["row_count"]) for r in A.rotation_plan(migrated, "2024-01-09").collect()}
    assert plan == {"2024-01-01": ("drop", 2), "2024-01-02": ("keep", 1), "2024-01-03": ("keep", 0),
                    "2024-01-04": ("keep", 1), "2024-01-09": ("add", 0), "2024-01-10": ("add", 0),
                    "2024-01-11": ("add", 0)}
    kept_files = sorted((tmp_path / "log" / "dt_date=2024-01-02").iterdir())
    assert log_jobs.rotate_log(table, spark, "2024-01-09") == [dt.date(2024, 1, 1)]
    assert log_jobs.read_partitioned_log(spark, table).count() == 2
    assert log_jobs.rotate_log(table, spark, "2024-01-09") == []
    assert not (tmp_path / "log" / "dt_date=2024-01-01").exists()
    assert sorted((tmp_path / "log" / "dt_date=2024-01-02").iterdir()) == kept_files


def test_migration_is_repeatable_and_handles_empty_logs(spark, tmp_path):
    log = log_frame(spark)
    table = str(tmp_path / "log")
    first = sorted(log_jobs.migrate_log(log, table).collect())
    assert sorted(log_jobs.migrate_log(log, str(tmp_path / "again")).collect()) == first
    with pytest.raises(AnalysisException):
        log_jobs.migrate_log(log.limit(1), table)
    assert sorted(log_jobs.read_partitioned_log(spark, table).collect()) == first
    empty = log_jobs.migrate_log(log.limit(0), str(tmp_path / "empty"))
    assert empty.count() == 0
    assert A.partition_calendar(log.limit(0)).count() == 0


def test_only_tables_of_this_application_lose_folders(spark, tmp_path):
    table = str(tmp_path / "log")
    A.with_day(log_frame(spark)).write.partitionBy("dt_date").parquet(table)
    with pytest.raises(PermissionError):
        log_jobs.rotate_log(table, spark, "2024-01-09")
    assert log_jobs.read_partitioned_log(spark, table).count() == 5


def _ledger_folder(spark, tmp_path):
    log_frame(spark).write.parquet(str(tmp_path / "log_users.parquet"))
    return str(tmp_path), str(tmp_path / "by_day")


def test_cut_over_reaches_every_session(spark, tmp_path):
    folder, table = _ledger_folder(spark, tmp_path)
    log_jobs.migrate_log(log_frame(spark).limit(1), table)
    log_jobs.cut_over_log(spark, folder, table)
    other = spark.newSession()
    assert Ledger(other, folder).log_users.count() == 4
    counts = {r["dt_date"].day: (r["old_rows"], r["new_rows"]) for r in log_jobs.log_rows_by_day(other, folder).collect()}
    assert counts == {1: (3, 2), 2: (1, 1), 4: (1, 1)}
    log_jobs.expire_log(spark, folder, "2024-01-09")
    assert Ledger(other, folder).log_users.count() == 2
    log_jobs.expire_log(spark, folder, "2024-01-08")
    assert Ledger(other, folder).log_users.count() == 2


def test_failed_cut_over_changes_no_name(spark, tmp_path, monkeypatch):
    folder, table = _ledger_folder(spark, tmp_path)
    log_jobs.migrate_log(log_frame(spark).limit(1), table)
    monkeypatch.setattr(log_jobs, "catch_up_log", lambda log, table: None)
    with pytest.raises(log_jobs.MigrationCheckFailed):
        log_jobs.cut_over_log(spark, folder, table)
    assert published.latest(spark, folder).tables == {} and Ledger(spark, folder).log_users.count() == 5


def test_two_jobs_cannot_publish_the_same_record(spark, tmp_path):
    before = published.latest(spark, str(tmp_path))
    published.publish(spark, str(tmp_path), before, {"a": {"paths": ["x"]}})
    with pytest.raises(published.PublishedMeanwhile):
        published.publish(spark, str(tmp_path), before, {"a": {"paths": ["y"]}})
    assert published.latest(spark, str(tmp_path)).tables == {"a": {"paths": ["x"]}}


def test_catch_up_adds_only_new_keys(spark, tmp_path):
    log = log_frame(spark)
    table = str(tmp_path / "log")
    log_jobs.migrate_log(log.limit(0).union(log_frame(spark, [("2024-01-01 10:00:00", 1, 1, '{"n":9}')])), table)
    added = log_jobs.catch_up_log(log, table).collect()
    assert {(r["idUser"], r["idAction"]) for r in added} == {(1, 2), (2, 1), (2, 0)}
    assert log_jobs.catch_up_log(log, table).count() == 0
    survivors = {r["Params"] for r in log_jobs.read_partitioned_log(spark, table).collect()}
    assert '{"n":9}' in survivors and '{"n":1}' not in survivors


def test_parse_payloads(spark):
    rows = [  # made-up payloads covering each reading rule
        '{"exec_state": "executed", "amount_oper": 10.18, "id_type_oper": 1, "balance_after": 28.49, "balance_before": 18.31}',
        '{"amount_oper":"50.005","error":"not enough funds","exec_state":"denied","id_type_oper":2}',
        '{"error": "invalid id_user", "exec_state": "error", "amount_oper": null, "id_type_oper": null, "note": "x"}',
        '{"exec_state": "executed", "amount_oper": 1',
        None,
        '[1, 2]',
        '{"amount_oper": 1} x', '{"amount_oper": 1}, "b": 2', '{"amount_oper": 1}}', '{"amount_oper": 1}]']
    log = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1, 1, p) for p in rows], schemas.LOG_USERS)
    got = {r["Params"]: r for r in A.parse_audit_params(log).collect()}
    first = got[rows[0]]
    assert (first["params_status"], first["amount_oper"], first["balance_after"], first["id_type_oper"]) == \
        ("ok", D("10.18"), D("28.49"), 1)
    assert got[rows[1]]["amount_oper"] == D("50.01") and got[rows[1]]["error"] == "not enough funds"
    assert got[rows[2]]["params_status"] == "ok" and got[rows[2]]["amount_oper"] is None
    assert got[rows[3]]["params_status"] == "invalid" and got[rows[3]]["exec_state"] is None
    assert got[None]["params_status"] == "null"
    assert all(got[r]["params_status"] == "invalid" for r in rows[5:])


def test_payloads_with_inner_braces_and_odd_spaces(spark):
    # Made-up payloads.
    rows = {'{"exec_state": "a}b"}': "a}b", '{"n": {"exec_state": "x"}, "exec_state": "y"}': "y", '\n{"exec_state": "z"}\t ': "z", "{}": None}
    broken = ['{"exec_state": "x"}\u2028', '{"exec_state": "x"} {}', '{"a": {}}}', "", "5", "null", '"{}"']
    log = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1, 1, p) for p in [*rows, *broken]], schemas.LOG_USERS)
    got = {r["Params"]: (r["params_status"], r["exec_state"]) for r in A.parse_audit_params(log).collect()}
    assert got == {p: ("ok", state) for p, state in rows.items()} | {p: ("invalid", None) for p in broken}


def test_filters_on_fields_do_not_parse_payloads_again(spark, sf0001):
    log = Ledger(spark, sf0001).log_users
    executed = A.parse_audit_params(log).where("params_status = 'ok' AND exec_state = 'executed' AND amount_oper > 5")
    plan = executed._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("parseJson" in line for line in filters), plan


def test_ingest_of_an_empty_and_an_all_invalid_log(spark, tmp_path):
    for name, rows in (("empty", []), ("invalid", [(dt.datetime(2024, 1, 1), 1, 1, "made up")])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schemas.LOG_USERS).write.parquet(f"{folder}/log")
        stored = log_jobs.ingest_log(spark, f"{folder}/log", f"{folder}/table", f"{folder}/bad")
        assert stored.count() == 0 and spark.read.schema(schemas.LOG_USERS).parquet(f"{folder}/bad").count() == len(rows)


def test_ingest_quarantines_unreadable_rows(spark, tmp_path):
    rows = [(dt.datetime(2024, 1, 1), 1, 1, '{"exec_state": "executed"}'),  # made up
            (dt.datetime(2024, 1, 2), 1, 1, '{"exec_state": '),
            (dt.datetime(2024, 1, 2), 2, 2, None)]
    source = str(tmp_path / "log_users.parquet")
    spark.createDataFrame(rows, schemas.LOG_USERS).coalesce(1).write.parquet(source)
    kept = log_jobs.ingest_log(spark, source, str(tmp_path / "out"), str(tmp_path / "quarantine"))
    assert kept.count() == 2
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    wrong = str(tmp_path / "wrong.parquet")
    spark.createDataFrame([(1, 1)], "dt int, idUser int").write.parquet(wrong)
    with pytest.raises(SchemaMismatch):
        log_jobs.ingest_log(spark, wrong, str(tmp_path / "o2"), str(tmp_path / "q2"))


def test_first_copy_follows_file_order(spark, tmp_path):
    rows = [("2024-01-05 00:00:00", 1, 1, "a"), ("2024-01-01 00:00:00", 2, 1, "b"),
            ("2024-01-20 00:00:00", 3, 1, "c"), ("2024-01-02 00:00:00", 4, 1, "d")]
    path = str(tmp_path / "log_users.parquet")
    log_frame(spark, rows).coalesce(1).write.parquet(path)
    early = log_jobs.first_copy(path, spark, "2024-01-10 00:00:00").collect()
    assert [r["Params"] for r in early] == ["a", "b"]


def test_sample_is_repeatable_and_bounded(spark, sf0001):
    from ledgerline.sources import Ledger
    from pyspark.sql import functions as F

    log = Ledger(spark, sf0001).log_users
    a = A.audit_sample(log, 0.1, seed=3)
    b = A.audit_sample(log.repartition(7), 0.1, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    per_day = log.groupBy(F.to_date("dt").alias("d")).count().collect()
    kept = {r["dt_date"]: r["count"] for r in a.groupBy("dt_date").count().collect()}
    for row in per_day:
        n = row["count"]
        assert abs(kept.get(row["d"], 0) - n * 0.1) <= 4 * (n * 0.1) ** 0.5 + 1


def test_sample_from_files_needs_no_shuffle(spark, sf0001):
    from pyspark.sql import functions as F

    a = log_jobs.run_audit_sample(spark, sf0001, 0.2, seed=5)
    b = log_jobs.run_audit_sample(spark, sf0001, 0.2, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    total = spark.read.parquet(f"{sf0001}/log_users.parquet").count()
    assert abs(a.count() - 0.2 * total) <= 4 * (0.2 * total) ** 0.5 + 1
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        a.explain()
    assert "Exchange" not in buffer.getvalue()
    assert a.filter(F.col("dt_date").isNull()).count() == 0


def test_audit_balance_mismatches(spark):
    from tests.fixtures import dimensions

    _, _, types, _ = dimensions(spark)
    payload = ('{{"exec_state": "executed", "amount_oper": {a}, "id_type_oper": {t}, '
               '"balance_after": {after}, "balance_before": {before}}}')
    rows = [  # made-up audit rows: consistent, inconsistent, unknown type, refused
        ("2024-01-01 10:00:00", 1, 1, payload.format(a="5.00", t=1, after="15.00", before="10.00")),
        ("2024-01-01 10:00:01", 1, 2, payload.format(a="5.00", t=2, after="15.00", before="10.00")),
        ("2024-01-01 10:00:02", 1, 1, payload.format(a="5.00", t=9, after="15.00", before="10.00")),
        ("2024-01-01 10:00:03", 1, 2, '{"error": "not enough funds", "exec_state": "denied", "amount_oper": 9.00, '
                                      '"id_type_oper": 2}')]
    got = {r["dt"].second: r["expected_after"] for r in A.audit_balance_mismatches(log_frame(spark, rows), types).collect()}
    assert got == {1: D("5.00"), 2: None}
