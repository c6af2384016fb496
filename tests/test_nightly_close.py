"""The nightly run over a small ledger folder: late requests, repeats and stops between its writes; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import DataFrameWriter

from ledgerline import schemas
from ledgerline.plans import closing_jobs, log_jobs
from ledgerline.sources import Ledger
from tests.fixtures import store_ledger


def _request(n: int, made: str, arrived: str, user: int, amount: str, kind: int = 1) -> tuple:
    return n, dt.datetime.fromisoformat(made), dt.datetime.fromisoformat(arrived), user, D(amount), kind


REQUESTS = [_request(101, "2024-01-03 08:00:00", "2024-01-03 08:00:01", 1, "7.00"),
            _request(102, "2024-01-01 08:00:00", "2024-01-03 09:00:00", 1, "3.00"),
            _request(103, "2024-01-03 10:00:00", "2024-01-03 10:00:00", 1, "500.00", 2),
            _request(103, "2024-01-03 10:00:00", "2024-01-03 10:00:00", 1, "500.00", 2),
            _request(104, "2024-01-04 10:00:00", "2024-01-04 10:00:00", 2, "9.00")]
STORED = [(1, 1, dt.date(2024, 1, 1), 1, D("1.00")), (2, 1, dt.date(2024, 1, 1), 1, D("1.00")),
          (3, 1, dt.date(2024, 1, 2), 1, D("8.00")), (4, 1, dt.date(2024, 1, 2), 1, D("8.00"))]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    store_ledger(spark, folder, requests=spark.createDataFrame(REQUESTS, schemas.REQUESTS),
                 operations_aggregates=spark.createDataFrame(STORED, schemas.OPERATIONS_AGGREGATES))
    return folder


def _state(spark, folder):
    t = Ledger(spark, folder)
    return {"sums": sorted(closing_jobs.daily_sums(spark, folder).collect()), "journal": sorted(t.user_operations.collect()),
            "log": sorted(map(str, t.log_users.collect())), "users": sorted(map(str, t.users.collect()))}


@pytest.fixture(scope="module")
def clean(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clean"))
    closing_jobs.open_folder(spark, folder, data_dir)
    closing_jobs.nightly_close(spark, folder, "2024-01-04")
    return folder


def test_late_requests_restate_their_own_day(spark, clean):
    state = _state(spark, clean)
    day = {(r["dt_date"].day, r["id_country"], r["id_type_oper"]): r["amount_aggregate"] for r in state["sums"]}
    # 2024-01-01 is summed anew with the late request; the doubled night of 2024-01-02 is not touched.
    assert day[1, 1, 1] == D("115.00") and [r["amount_aggregate"] for r in state["sums"] if r["dt_date"].day == 2] == [D("8.00")] * 2
    assert day[3, 1, 1] == D("7.00") and day[3, 2, 1] == D("200.00")
    assert {r["id_operation"] for r in state["journal"]} == {*range(1, 9), 101, 102}
    assert len(state["log"]) == 5 + 3
    balances = {r["id_user"]: r["user_balance"] for r in Ledger(spark, clean).users.collect()}
    assert balances[1] == D("110.00") and balances[2] == D("10.00")


def test_a_repeated_run_changes_nothing(spark, clean):
    before = _state(spark, clean)
    closing_jobs.nightly_close(spark, clean, "2024-01-04")
    assert _state(spark, clean) == before


def test_the_next_night_goes_on_from_the_last(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    closing_jobs.open_folder(spark, folder, data_dir)
    for as_of in ("2024-01-04", "2024-01-05", "2024-01-04"):
        closing_jobs.nightly_close(spark, folder, as_of)
    assert {r["id_user"]: r["user_balance"] for r in Ledger(spark, folder).users.collect()}[2] == D("19.00")


def test_a_stop_at_any_write_leaves_no_trace(spark, data_dir, clean, tmp_path, monkeypatch):
    folder = str(tmp_path)
    closing_jobs.open_folder(spark, folder, data_dir)
    opened = _state(spark, folder)
    write, publish = DataFrameWriter.parquet, closing_jobs.published.publish
    for name in ("outcomes", "user_operations", "log_users", "users", "daily_sums"):
        def stop_before(self, path, *args, name=name, **options):
            if f"/{name}/" in path:
                raise InterruptedError(name)
            return write(self, path, *args, **options)
        monkeypatch.setattr(DataFrameWriter, "parquet", stop_before)
        with pytest.raises(InterruptedError):
            closing_jobs.nightly_close(spark, folder, "2024-01-04")
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        assert _state(spark, folder) == opened

    def stop(*args):
        raise InterruptedError
    monkeypatch.setattr(closing_jobs.published, "publish", stop)
    with pytest.raises(InterruptedError):
        closing_jobs.nightly_close(spark, folder, "2024-01-04")
    monkeypatch.setattr(closing_jobs.published, "publish", publish)
    assert _state(spark, folder) == opened
    closing_jobs.nightly_close(spark, folder, "2024-01-04")
    assert _state(spark, folder) == _state(spark, clean)


def test_expired_days_stay_expired_after_a_nightly_run(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    closing_jobs.open_folder(spark, folder, data_dir)
    log_jobs.migrate_log(Ledger(spark, folder).log_users, f"{folder}/by_day")
    log_jobs.cut_over_log(spark, folder, f"{folder}/by_day")
    log_jobs.expire_log(spark, folder, "2024-01-09")
    closing_jobs.nightly_close(spark, folder, "2024-01-04")
    # The late request of 2024-01-01 is logged under a day that has expired.
    assert sorted(r["dt"].day for r in Ledger(spark, folder).log_users.collect()) == [2, 3, 3, 4]
    log_jobs.expire_log(spark, folder, "2024-01-10")
    assert sorted(r["dt"].day for r in Ledger(spark, folder).log_users.collect()) == [3, 3, 4]
