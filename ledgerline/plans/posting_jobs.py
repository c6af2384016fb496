"""The batch posting job and the request intake job.

``post_requests`` keeps a ledger store folder:

* ``outcomes/run=<id>``: the decided requests of each run, the one record of truth;
* ``user_operations/run=<id>``: journal rows of executed requests;
* ``log_users/run=<id>``: audit rows of logged outcomes, rows sharing a key kept;
* ``balances/run=<id>``: the full balance snapshot after the run;
* ``runs/run=<id>``: a marker written once everything of the run is stored.

A run first finishes any earlier run whose outcomes were committed but whose
marker is missing (a stop after the outcomes were written), deriving its
journal, log and snapshot again from the stored outcomes. It then posts only
request ids that no earlier run decided, starting from the latest snapshot. A
repeated or resumed run therefore applies no request twice and leaves the same
outcomes, journal, log and balances as one clean run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.timecols import ntz
from ledgerline.operators import posting
from ledgerline.session import fresh_path
from ledgerline.sources import Ledger, read_table, table_path
from ledgerline.sources.files import folders_holding


_MARKER = T.StructType([T.StructField("finished_at", T.TimestampNTZType(), True)])


def _new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _finish_run(spark: SparkSession, store: str, run: str, opening: DataFrame) -> None:
    """Derive and store the journal, log and snapshot of a run from its stored outcomes."""
    outcomes = (spark.read.schema(schemas.OUTCOMES).parquet(f"{store}/outcomes/run={run}"))
    derived = {
        "user_operations": posting.journal_entries(outcomes),
        "log_users": posting.audit_entries(outcomes),
        "balances": posting.closing_balances(opening, outcomes),
    }
    # The three tables are independent jobs over the stored outcomes; they run side by side.
    with ThreadPoolExecutor(max_workers=len(derived)) as pool:
        list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(f"{store}/{item[0]}/run={run}"),
                      derived.items()))
    marker = spark.createDataFrame([(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),)], _MARKER)
    marker.coalesce(1).write.mode("overwrite").parquet(f"{store}/runs/run={run}")


def _runs(spark: SparkSession, store: str, name: str) -> list[str]:
    """The runs whose part of a stored table was committed as a whole, oldest first."""
    return [folder.removeprefix("run=") for folder in folders_holding(spark, f"{store}/{name}/run=*/_SUCCESS")]


def _stored(spark: SparkSession, store: str, name: str, schema: T.StructType, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/{name}/run={run}" for run in runs])


def _snapshot(spark: SparkSession, store: str, run: str | None, users: DataFrame) -> DataFrame:
    if run is None:
        return users.select(*schemas.USERS.fieldNames())
    return spark.read.schema(schemas.USERS).parquet(f"{store}/balances/run={run}")


def post_requests(requests: DataFrame, users: DataFrame, type_opers: DataFrame, store: str) -> DataFrame:
    """Post every request not yet posted into ``store`` and return all stored outcomes."""
    spark = requests.sparkSession
    finished, committed = _runs(spark, store, "runs"), _runs(spark, store, "outcomes")
    for run in committed:
        if run not in finished:
            _finish_run(spark, store, run, _snapshot(spark, store, finished[-1] if finished else None, users))
            finished.append(run)
    opening = _snapshot(spark, store, finished[-1] if finished else None, users)
    pending = requests
    if committed:
        # A request id keeps its dt, so only stored outcomes inside the batch's dt range can repeat it;
        # the range reaches the Parquet scan and bounds the anti join however long the history grows.
        span = requests.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
        if span["lo"] is not None:
            seen = stored_outcomes(spark, store).filter(F.col("dt").between(ntz(span["lo"]), ntz(span["hi"]))).select("request_id")
            pending = requests.join(seen, "request_id", "left_anti")
    outcomes = posting.posting_outcomes(pending, opening, type_opers)
    run = _new_run_id()
    outcomes.write.mode("errorifexists").parquet(f"{store}/outcomes/run={run}")
    _finish_run(spark, store, run, opening)
    return stored_outcomes(spark, store)


def stored_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """The outcomes of all committed runs; what a stopped write left behind is not read."""
    return _stored(spark, store, "outcomes", schemas.OUTCOMES, _runs(spark, store, "outcomes"))


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The journal, log or latest balances of a ledger store."""
    tables = {"balances": schemas.USERS, "user_operations": schemas.USER_OPERATIONS, "log_users": schemas.LOG_USERS}
    if name not in tables:
        raise ValueError(f"unknown stored table {name!r}")
    finished = _runs(spark, store, "runs")
    return _stored(spark, store, name, tables[name], finished[-1:] if name == "balances" else finished)


def ingest_requests(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load raw requests with the declared schema, collapse redelivered copies and store them.

    A file whose columns or types differ from the declared schema fails the job.
    Copies of a request id are identical, so one survives, with ``copies`` the
    number of rows that carried the id. Rows with NULL user, amount or type are
    kept: posting records them as errors.
    """
    raw = read_table(spark, path, schemas.REQUESTS, strict=True)
    deduped = (raw.groupBy("request_id")
               .agg(*[F.any_value(c).alias(c) for c in schemas.REQUESTS.fieldNames() if c != "request_id"],
                    F.count(F.lit(1)).alias("copies"))
               .select(*schemas.REQUESTS.fieldNames(), "copies"))
    deduped.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _outcomes(spark: SparkSession, data_dir: str) -> tuple[Ledger, DataFrame]:
    t = Ledger(spark, data_dir)
    return t, posting.posting_outcomes(t.requests, t.users, t.type_opers_dim)


def run_post_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return post_requests(t.requests, t.users, t.type_opers_dim, fresh_path(spark, "post_requests"))


def run_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_requests(spark, table_path(data_dir, "requests"), fresh_path(spark, "ingest_requests"))


def run_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return posting.classify_requests(t.requests, t.users, t.type_opers_dim)


def run_posting_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir)[1]


def run_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t, outcomes = _outcomes(spark, data_dir)
    return posting.closing_balances(t.users, outcomes)


def run_journal_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting.journal_entries(_outcomes(spark, data_dir)[1])


def run_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting.audit_entries(_outcomes(spark, data_dir)[1])


def run_posting_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting.posting_outcome_summary(_outcomes(spark, data_dir)[1])


def run_posting_throughput_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t, outcomes = _outcomes(spark, data_dir)
    return posting.posting_throughput_by_hour(outcomes, t.requests)


def run_late_arrival_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return posting.late_arrival_effects(t.requests, t.users, t.type_opers_dim)
