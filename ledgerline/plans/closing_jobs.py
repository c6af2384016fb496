"""The nightly run over a ledger folder: post the day's requests and bring every table that they touch up to date.

Outcomes, journal, audit log, balances and daily sums of a run are written as new files and take effect together, when the
run publishes its record (``sources.published``). A run that stops earlier has changed nothing, and the next one starts
afresh, so no request is ever applied twice. All jobs that read the folder see the tables after the last complete run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timecols import as_date, day_of, in_days
from ledgerline.operators import aggregates as agg
from ledgerline.operators import posting
from ledgerline.session import fresh_path
from ledgerline.sources import Ledger, published, table_path

_SUMS = ["id_country", "id_type_oper", "amount_aggregate"]


def _store_sums(sums: DataFrame, path: str) -> dict[str, str]:
    return published.write_days(sums.select(*_SUMS, "dt_date"), path)


def open_folder(spark: SparkSession, folder: str, data_dir: str) -> None:
    """Begin a ledger folder with the tables of ``data_dir``, which stay unchanged; stored sums are copied by day."""
    published.adopt(spark, folder, {name: table_path(data_dir, name) for name in schemas.TABLES if name != "operations_aggregates"})
    sums = Ledger(spark, data_dir).operations_aggregates
    days = _store_sums(sums, f"{folder}/daily_sums/opening")
    published.publish(spark, folder, published.latest(spark, folder), {"daily_sums": {"days": days}})


def daily_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily sums of a ledger folder."""
    return published.read_entry(spark, published.latest(spark, folder).tables["daily_sums"], schemas.AGGREGATES)


def restate_days(before: published.Record, journal: DataFrame, users: DataFrame, days: set[_dt.date], path: str) -> dict:
    """The folder's daily sums with those of ``days`` computed anew from the journal, as an entry to publish."""
    rows = journal.where(day_of(F.col("dt")).isin(sorted(days)))
    restated = _store_sums(agg.daily_aggregates_span(rows, users, min(days), max(days)), path)
    touched = {day.isoformat() for day in days}
    kept = {day: stored for day, stored in before.tables["daily_sums"]["days"].items() if day not in touched}
    return {"days": kept | restated}


def days_of(rows: DataFrame) -> set[_dt.date]:
    """The days on which the rows lie: a calendar's worth of values, whatever the number of rows."""
    return {r["day"] for r in rows.select(day_of(F.col("dt")).alias("day")).distinct().collect()}


def nightly_close(spark: SparkSession, folder: str, as_of) -> None:
    """Post the requests that arrived on the day before ``as_of`` and restate the sums of every day they touch.

    Requests apply in the order of their own time, from the balances that the last run left. The sums of that day and of each
    day with a newly executed request are computed anew from the journal, so a late request counts on its own day, and a
    missed or doubled night among them is put right. Requests of the day that an earlier run has posted are left out; without
    others the run changes nothing.
    """
    day = as_date(as_of) - _dt.timedelta(days=1)
    before = published.latest(spark, folder)
    t = Ledger(spark, folder)
    arrived = t.requests.where(in_days(F.col("received_at"), day, day))
    closed = before.notes.get("closed", {})
    posted = closed.get(day.isoformat(), [])
    if posted:
        arrived = arrived.join(spark.read.schema(schemas.OUTCOMES).parquet(*posted).select("request_id"), "request_id", "left_anti")
        if arrived.isEmpty():
            return
    run = f"{day.isoformat()}-{uuid.uuid4().hex}"
    paths = {name: f"{folder}/{name}/{run}" for name in ("outcomes", "user_operations", "log_users", "users")}
    posting.posting_outcomes(arrived, t.users, t.type_opers_dim).write.parquet(paths["outcomes"])
    outcomes = spark.read.schema(schemas.OUTCOMES).parquet(paths["outcomes"])
    effects = {"user_operations": posting.journal_entries(outcomes), "log_users": posting.audit_entries(outcomes),
               "users": posting.closing_balances(t.users, outcomes)}
    with ThreadPoolExecutor(max_workers=len(effects)) as pool:
        list(pool.map(lambda effect: effect[1].write.parquet(paths[effect[0]]), effects.items()))

    added = spark.read.schema(schemas.USER_OPERATIONS).parquet(paths["user_operations"])
    users = spark.read.schema(schemas.USERS).parquet(paths["users"])
    sums = restate_days(before, t.user_operations.unionByName(added), users, {day} | days_of(added), f"{folder}/daily_sums/{run}")
    tables = {name: published.with_rows(before.tables[name], paths[name]) for name in ("user_operations", "log_users")}
    published.publish(spark, folder, before, tables | {"users": {"paths": [paths["users"]]}, "daily_sums": sums},
                      {"closed": closed | {day.isoformat(): [*posted, paths["outcomes"]]}})


def run_nightly_close(spark: SparkSession, data_dir: str, as_of="2026-03-15") -> DataFrame:
    """The daily sums after the nightly run of ``as_of`` over a fresh ledger folder."""
    folder = fresh_path(spark, "nightly_close")
    open_folder(spark, folder, data_dir)
    nightly_close(spark, folder, as_of)
    return daily_sums(spark, folder)
