"""Jobs that load, migrate, catch up and rotate the day-partitioned audit log.

The migrated log is a Parquet folder partitioned by ``dt_date``; each row lies
in the partition of its own day. Writes go through range partitioning on
(dt_date, key), which both deduplicates and groups each day into few tasks, so
a busy day is split over several tasks and every task writes files for few days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timecols import as_date, day_of, in_days, ntz
from ledgerline.operators import audit_log as A
from ledgerline.session import checkpointed, fresh_path
from ledgerline.sources import Ledger, published, read_table, table_path
from ledgerline.sources.files import drop_partitions, made_here


def read_partitioned_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PARTITIONED_LOG).parquet(path).select(*schemas.PARTITIONED_LOG.fieldNames())


def _write_days(rows: DataFrame, path: str, mode: str, observation: Observation | None = None) -> None:
    ordered = rows.select(*A.LOG_COLUMNS, "dt_date").repartitionByRange("dt_date", *A.LOG_KEY)
    if observation is not None:
        ordered = ordered.observe(observation, F.count(F.lit(1)).alias("rows"))
    ordered.write.mode(mode).partitionBy("dt_date").parquet(path)


class MigrationCheckFailed(RuntimeError):
    """The migrated table does not hold one row for every key of the source."""


def migrate_log(log: DataFrame, table: str, view: str | None = None) -> DataFrame:
    """Rewrite the flat log as a day-partitioned table of one row per key, then switch readers.

    The row count of the written table must equal the number of distinct keys of
    the source, or the job fails before any reader is switched. The number of
    keys is observed on the deduplicating aggregate while it is written, so the
    check costs a count of the new table, not a second pass over the source. The source is
    never modified. ``table`` must be a new folder, so no table in use is touched. With ``view`` the
    named temporary view is pointed at the new table; ``cut_over_log`` switches all sessions.
    """
    spark = log.sparkSession
    keys = Observation("distinct_keys")
    _write_days(A.with_day(A.dedupe_log(log)), table, "errorifexists", keys)
    made_here(spark, table)
    migrated = read_partitioned_log(spark, table)
    expected = keys.get["rows"]
    written = migrated.count()
    if written != expected:
        raise MigrationCheckFailed(f"migrated {written} rows for {expected} distinct keys")
    if view:
        migrated.createOrReplaceTempView(view)
    return migrated


def first_copy(log_path: str, spark: SparkSession, cutoff) -> DataFrame:
    """Rows written before the first row stamped at or after ``cutoff``, in file order.

    File order is the row index within the file, read from the file metadata.
    """
    raw = (spark.read.schema(schemas.LOG_USERS).parquet(log_path)
           .select(*A.LOG_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.row_index").alias("_row")))
    first_late = (raw.filter(F.col("dt") >= ntz(cutoff))
                  .agg(F.min(F.struct("_file", "_row")).alias("p")).first()["p"])
    if first_late is None:
        return raw.select(*A.LOG_COLUMNS)
    before = ((F.col("_file") < F.lit(first_late["_file"]))
              | ((F.col("_file") == F.lit(first_late["_file"])) & (F.col("_row") < F.lit(first_late["_row"]))))
    return raw.filter(before).select(*A.LOG_COLUMNS)


def catch_up_log(log: DataFrame, table: str) -> DataFrame:
    """Append log rows whose key the migrated table lacks; return the appended rows.

    Keys already migrated keep their row even when later rows differ, so a
    second pass after appending finds nothing.
    """
    spark = log.sparkSession
    existing = read_partitioned_log(spark, table)
    rows = checkpointed(A.catch_up_rows(log, existing))
    _write_days(rows, table, "append")
    return rows


def ingest_log(spark: SparkSession, path: str, table: str, quarantine: str) -> DataFrame:
    """Load the raw log with its declared schema, store readable rows by day and quarantine the rest.

    Rows whose payload is missing or a valid JSON object are parsed and stored
    partitioned by day; rows whose payload cannot be read go unchanged to the
    quarantine table. Together they are exactly the input; nothing is deduplicated.
    """
    raw = read_table(spark, path, schemas.LOG_USERS, strict=True)
    parsed = checkpointed(A.parse_audit_params(raw))
    bad = F.col("params_status") == "invalid"
    parsed.filter(bad).select(*A.LOG_COLUMNS).write.mode("errorifexists").parquet(quarantine)
    good = parsed.filter(~bad).withColumn("dt_date", day_of(F.col("dt")))
    (good.repartitionByRange("dt_date", *A.LOG_KEY).write.mode("errorifexists")
     .partitionBy("dt_date").parquet(table))
    return spark.read.schema(good.schema).parquet(table).select(*A.PARSED_COLUMNS)


def cut_over_log(spark: SparkSession, folder: str, table: str) -> None:
    """Make the migrated ``table`` the folder's ``log_users`` for all sessions; the old log stays readable as ``log_users_old``.

    Rows written to the log since the first copy are carried over before the switch. If a key of the log is missing from the
    table after that, the job fails and both names stay as they were.
    """
    before = published.latest(spark, folder)
    log = Ledger(spark, folder).log_users
    catch_up_log(log, table)
    migrated = read_partitioned_log(spark, table)
    missing = log.select(*A.LOG_KEY).join(migrated.select(*A.LOG_KEY), A.LOG_KEY, "left_anti")
    if not missing.isEmpty():
        raise MigrationCheckFailed(f"{table} lacks keys of the log")
    old = before.tables.get("log_users", {"paths": [table_path(folder, "log_users")]})
    published.publish(spark, folder, before, {"log_users": {"paths": [table], "by_day": True}, "log_users_old": old})


def log_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day of the old log and of the log that replaced it, as any session reads them."""
    old = published.read_entry(spark, published.latest(spark, folder).tables["log_users_old"], schemas.LOG_USERS)
    counts = [log.groupBy(day_of(F.col("dt")).alias("dt_date")).agg(F.count(F.lit(1)).alias(name))
              for log, name in ((old, "old_rows"), (Ledger(spark, folder).log_users, "new_rows"))]
    return (counts[0].join(counts[1], "dt_date", "left")
            .select("dt_date", "old_rows", F.coalesce("new_rows", F.lit(0)).alias("new_rows")))


def _cutoff(as_of, keep_days: int) -> _dt.date:
    return as_date(as_of) - _dt.timedelta(days=keep_days)


def rotate_log(table: str, spark: SparkSession, as_of, keep_days: int = 7) -> list[_dt.date]:
    """Delete every day partition before as_of - keep_days; return the days removed.

    Whole folders go and no other file is touched, so a repeated run with the same as_of changes nothing. Only tables that
    this application has created are deleted from; ``expire_log`` ends the days of a log that other sessions read. The list
    of days, not the rows, is what reaches the driver.
    """
    days = (read_partitioned_log(spark, table).where(F.col("dt_date") < F.lit(_cutoff(as_of, keep_days)))
            .select("dt_date").distinct().collect())
    doomed = sorted(r["dt_date"] for r in days)
    drop_partitions(spark, table, [f"dt_date={day.isoformat()}" for day in doomed])
    return doomed


def expire_log(spark: SparkSession, folder: str, as_of, keep_days: int = 7) -> None:
    """End the days before as_of - keep_days of the folder's migrated log for all sessions, in one step.

    Readers skip the expired partitions from then on; a storage rule may delete their folders at any later time. An earlier
    as_of than before brings no day back.
    """
    before = published.latest(spark, folder)
    entry = before.tables.get("log_users", {})
    if not entry.get("by_day"):
        raise ValueError(f"{folder}: the log is not partitioned by day")
    first = max(_cutoff(as_of, keep_days).isoformat(), entry.get("from_day", ""))
    if first != entry.get("from_day"):
        published.publish(spark, folder, before, {"log_users": entry | {"from_day": first}})


def _migrated(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame]:
    table = fresh_path(spark, name)
    return table, migrate_log(Ledger(spark, data_dir).log_users, table)


def run_parse_audit_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_audit_params(Ledger(spark, data_dir).log_users)


def run_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_path(spark, "ingest_log")
    return ingest_log(spark, table_path(data_dir, "log_users"), f"{base}/log", f"{base}/quarantine")


def run_partition_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.partition_calendar(Ledger(spark, data_dir).log_users)


def run_dedupe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dedupe_log(Ledger(spark, data_dir).log_users)


def run_migrate_log(spark: SparkSession, data_dir: str, view: str = "log_users") -> DataFrame:
    """Migrate the log and point the session's ``log_users`` view at the day-partitioned table."""
    table = fresh_path(spark, "migrate_log")
    return migrate_log(Ledger(spark, data_dir).log_users, table, view=view)


def _keyed(log: DataFrame) -> DataFrame:
    """The rows that the migrated table would hold, without writing it."""
    return A.with_day(A.dedupe_log(log))


def run_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.partition_stats(_keyed(Ledger(spark, data_dir).log_users))


def run_read_partition(spark: SparkSession, data_dir: str, name: str = "p20260314") -> DataFrame:
    """One day's partition, for which only that day of the log is read."""
    day = A.day_of_partition(name)
    return A.read_partition(_keyed(Ledger(spark, data_dir).log_users.filter(in_days(F.col("dt"), day, day))), name)


def run_rotation_plan(spark: SparkSession, data_dir: str, as_of="2026-03-28", keep_days: int = 7,
                      ahead_days: int = 2) -> DataFrame:
    return A.rotation_plan(_keyed(Ledger(spark, data_dir).log_users), as_of, keep_days, ahead_days)


def run_rotate_log(spark: SparkSession, data_dir: str, as_of="2026-03-28", keep_days: int = 7) -> DataFrame:
    table, _ = _migrated(spark, data_dir, "rotate_log")
    rotate_log(table, spark, as_of, keep_days)
    return read_partitioned_log(spark, table)


def run_catch_up_log(spark: SparkSession, data_dir: str, cutoff="2026-03-20 00:00:00") -> DataFrame:
    path = table_path(data_dir, "log_users")
    log = Ledger(spark, data_dir).log_users
    table = fresh_path(spark, "catch_up_log")
    migrate_log(first_copy(path, spark, cutoff), table)
    return catch_up_log(log, table)


def run_log_cutover(spark: SparkSession, data_dir: str, cutoff="2026-03-20 00:00:00") -> DataFrame:
    """Cut over to a copy that was begun before the rows from ``cutoff`` on were written, then count both logs per day."""
    folder = fresh_path(spark, "log_cutover")
    path = table_path(data_dir, "log_users")
    published.adopt(spark, folder, {"log_users": path})
    table = f"{folder}/log_users_by_day"
    migrate_log(first_copy(path, spark, cutoff), table)
    cut_over_log(spark, folder, table)
    return log_rows_by_day(spark, folder)


def run_log_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.log_key_collisions(Ledger(spark, data_dir).log_users)


def run_refusal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.refusal_rates(Ledger(spark, data_dir).log_users)


def run_log_journal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return A.log_journal_reconciliation(t.log_users, t.user_operations)


def run_audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The sample drawn straight from the files: rows are identified by file name and row index."""
    log = (spark.read.schema(schemas.LOG_USERS).parquet(table_path(data_dir, "log_users"))
           .select(*A.LOG_COLUMNS, F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.row_index").alias("_row")))
    return A.audit_sample(log, fraction, seed, position=["_file", "_row"])


def run_audit_balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return A.audit_balance_mismatches(t.log_users, t.type_opers_dim)


def run_denial_recovery(spark: SparkSession, data_dir: str, span_hours: int = 24) -> DataFrame:
    return A.denial_recovery(Ledger(spark, data_dir).log_users, span_hours)
