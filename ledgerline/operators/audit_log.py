"""The audit log: parsing payloads, deduplicating keys and describing day partitions.

The log has no key of its own. Its day-partitioned form keeps one row per
(idUser, idAction, dt); among rows of a key with different payloads the one
whose Params is smallest in binary (UTF-8 byte) order survives, a non-NULL
payload beating NULL. That rule is a plain ``min`` aggregate, so keys with many
rows are reduced map-side before the shuffle and the result never depends on
file order.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import audit_json
from ledgerline.functions.timecols import as_date, day_of, epoch_micros

LOG_COLUMNS = ["dt", "idUser", "idAction", "Params"]
LOG_KEY = ["idUser", "idAction", "dt"]
PARSED_COLUMNS = LOG_COLUMNS + ["params_status"] + [name for name, _ in audit_json.PARSED_FIELDS]
PARTITION_NAME = re.compile(r"p(\d{8})")


def parse_audit_params(log: DataFrame) -> DataFrame:
    """Every log row, repeats kept, with its payload parsed into typed fields and a status."""
    return audit_json.with_payload(log.select(*LOG_COLUMNS)).select(*LOG_COLUMNS, *audit_json.payload_fields())


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per (idUser, idAction, dt): the keyed form of the log."""
    return log.groupBy(*LOG_KEY).agg(F.min("Params").alias("Params")).select(*LOG_COLUMNS)


def partition_name(day: Column) -> Column:
    return F.date_format(day, "'p'yyyyMMdd")


def upper_bound(day: Column) -> Column:
    return F.date_add(day, 1).cast("timestamp_ntz")


def partition_calendar(log: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last dt, empty days included."""
    span = log.agg(day_of(F.min("dt")).alias("first"), day_of(F.max("dt")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("dt_date"))
    return days.select("dt_date", partition_name(F.col("dt_date")).alias("partition_name"),
                       upper_bound(F.col("dt_date")).alias("upper_bound"))


def with_day(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS, day_of(F.col("dt")).alias("dt_date"))


def partition_stats(migrated: DataFrame) -> DataFrame:
    """Row count of every day of the migrated log's calendar, 0 for an empty day."""
    counts = migrated.groupBy("dt_date").agg(F.count(F.lit(1)).alias("row_count"))
    return (partition_calendar(migrated).join(counts, "dt_date", "left")
            .select("dt_date", "partition_name",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                    "upper_bound"))


def day_of_partition(name: str) -> _dt.date | None:
    """The day a partition name spells (``p`` then yyyyMMdd), or None if it spells none."""
    match = PARTITION_NAME.fullmatch(name or "")
    if not match:
        return None
    try:
        return _dt.datetime.strptime(match.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def read_partition(migrated: DataFrame, name: str) -> DataFrame:
    """All rows of one named day partition; an invalid name gives no rows."""
    day = day_of_partition(name)
    if day is None:
        return migrated.limit(0)
    return migrated.filter(F.col("dt_date") == F.lit(day))


def rotation_plan(migrated: DataFrame, as_of, keep_days: int = 7, ahead_days: int = 2) -> DataFrame:
    """Each day partition with its row count and whether rotation drops, keeps or adds it.

    A day before as_of - keep_days is dropped; as_of and the next ahead_days days
    are provisioned, and added when not yet present.
    """
    spark = migrated.sparkSession
    as_of = as_date(as_of)
    cutoff = as_of - _dt.timedelta(days=keep_days)
    present = partition_stats(migrated).select("dt_date", F.col("row_count"), F.lit(True).alias("present"))
    ahead = spark.createDataFrame([(as_of + _dt.timedelta(days=i),) for i in range(ahead_days + 1)],
                                  "dt_date date")
    days = present.join(ahead, "dt_date", "full_outer")
    action = (F.when(F.col("present").isNull(), F.lit("add"))
              .when(F.col("dt_date") < F.lit(cutoff), F.lit("drop"))
              .otherwise(F.lit("keep")))
    return days.select("dt_date", partition_name(F.col("dt_date")).alias("partition_name"),
                       F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
                       action.alias("action"))


def catch_up_rows(log: DataFrame, existing: DataFrame) -> DataFrame:
    """Keyed log rows whose key the migrated table does not hold yet, with dt_date."""
    fresh = dedupe_log(log).join(existing.select(*LOG_KEY), LOG_KEY, "left_anti")
    return with_day(fresh)


def log_key_collisions(log: DataFrame) -> DataFrame:
    """Keys shared by rows with different payloads: the rows a keyed log would lose."""
    distinct_params = F.count_distinct("Params") + F.max(F.col("Params").isNull().cast("int"))
    per_key = log.groupBy(*LOG_KEY).agg(F.count(F.lit(1)).alias("log_rows"),
                                        distinct_params.cast("bigint").alias("distinct_params"))
    return (per_key.filter(F.col("distinct_params") >= 2)
            .withColumn("lost_rows", F.col("distinct_params") - 1))


def refusal_rates(log: DataFrame) -> DataFrame:
    """Per day and action: rows recording executions, denials, errors or unreadable payloads."""
    parsed = parse_audit_params(log)
    ok = F.col("params_status") == "ok"
    state = F.col("exec_state")
    return (parsed.groupBy(day_of(F.col("dt")).alias("dt_date"), "idAction")
            .agg(F.count(F.lit(1)).alias("log_rows"),
                 F.count(F.when(ok & (state == "executed"), True)).alias("executed"),
                 F.count(F.when(ok & (state == "denied"), True)).alias("denied"),
                 F.count(F.when(ok & (state == "error"), True)).alias("errors"),
                 F.count(F.when(F.col("params_status").isin("null", "invalid"), True)).alias("unreadable")))


def log_journal_reconciliation(log: DataFrame, ops: DataFrame) -> DataFrame:
    """Keys (user, second, type, amount) where executed log rows and journal rows differ in count."""
    key = ["id_user", "dt", "id_type_oper", "amount_oper"]
    executed = parse_audit_params(log).filter((F.col("params_status") == "ok") & (F.col("exec_state") == "executed"))
    logged = (executed.select(*LOG_COLUMNS, "id_type_oper", "amount_oper").distinct()
              .select(F.col("idUser").alias("id_user"), "dt", "id_type_oper", "amount_oper")
              .groupBy(*key).agg(F.count(F.lit(1)).alias("log_rows")))
    journal = ops.groupBy(*key).agg(F.count(F.lit(1)).alias("journal_rows"))
    both = journal.join(logged, key, "full_outer")
    return (both.select(*key, F.coalesce("journal_rows", F.lit(0)).alias("journal_rows"),
                        F.coalesce("log_rows", F.lit(0)).alias("log_rows"))
            .filter(F.col("journal_rows") != F.col("log_rows")))


def audit_sample(log: DataFrame, fraction: float = 0.01, seed: int = 17,
                 position: list[str] | None = None) -> DataFrame:
    """A repeatable sample: each log row kept independently with probability ``fraction``.

    A row's fate is a hash of the seed, its columns and what tells identical
    rows apart, so the sample depends on neither file order nor partitioning.
    With ``position`` columns (such as the file name and row index) the row is
    identified by them and the sample is a plain filter, with no shuffle.
    Without them, identical rows are counted (a partial aggregate) and numbered,
    so a large group of copies costs one counted row per map task.
    """
    resolution = 1 << 40
    threshold = int(fraction * resolution)

    def draw(*identity):
        return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in LOG_COLUMNS], *identity), F.lit(resolution))

    if position:
        kept = log.filter(draw(*[F.col(c) for c in position]) < threshold)
        return with_day(kept)
    counted = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.select(*LOG_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return with_day(numbered.filter(draw(F.col("_copy")) < threshold))


def audit_balance_mismatches(log: DataFrame, type_opers: DataFrame) -> DataFrame:
    """Executed audit rows whose recorded balances contradict their own amount.

    For a readable executed payload, balance_after must equal balance_before
    plus amount_oper times the direction of its operation type. Rows breaking
    that, or naming a type that does not exist, point at a corrupted log or a
    balance changed outside posting.
    """
    parsed = parse_audit_params(log).filter((F.col("params_status") == "ok") & (F.col("exec_state") == "executed"))
    joined = parsed.join(type_opers.select("id_type_oper", "direction"), "id_type_oper", "left")
    expected = (F.col("balance_before") + F.col("amount_oper") * F.col("direction")).cast("decimal(38,2)")
    return (joined.withColumn("expected_after", expected)
            .filter(~F.col("balance_after").eqNullSafe(F.col("expected_after")))
            .select("dt", "idUser", "idAction", "id_type_oper", "amount_oper", "balance_before", "balance_after",
                    "expected_after"))


def denial_recovery(log: DataFrame, span_hours: int = 24) -> DataFrame:
    """Per day, how many denied debits the user followed up within ``span_hours`` by a top-up or an equal or larger debit.

    Time is cut into buckets of one span, so the rows that may answer a denial lie in its bucket or the next one.
    Executed rows stand in their own bucket and, as ``ahead``, in the one before. Running maxima from the end of the
    own bucket and from the start of the next cover the span exactly, and no task holds more than two spans of a user.
    """
    span = span_hours * 3_600_000_000
    parsed = parse_audit_params(log).filter((F.col("params_status") == "ok")
                                            & F.col("exec_state").isin("denied", "executed"))
    rows = (parsed.select(*LOG_COLUMNS, "exec_state", "amount_oper").distinct()
            .withColumn("at", epoch_micros(F.col("dt"))).withColumn("denied", F.col("exec_state") == "denied"))
    places = F.when(F.col("denied"), F.array(F.lit(False))).when(F.col("idAction").isin(1, 2), F.array(F.lit(False), F.lit(True)))
    both = (rows.withColumn("ahead", F.explode(places))
            .withColumn("bucket", F.floor(F.col("at") / span) - F.col("ahead").cast("long"))
            .withColumn("until", F.col("at") + F.when(F.col("denied"), span).otherwise(0)))
    of_bucket = Window.partitionBy("idUser", "bucket")
    after = of_bucket.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    before_end = of_bucket.orderBy("until").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def best(action: int, value: Column) -> Column:
        def among(ahead: bool) -> Column:
            return F.max(F.when(~F.col("denied") & (F.col("ahead") == ahead) & (F.col("idAction") == action), value))
        return F.greatest(among(False).over(after), among(True).over(before_end))

    found = both.select("dt", "denied", "amount_oper", best(1, F.lit(1)).alias("top_up"),
                        best(2, F.col("amount_oper")).alias("largest")).filter("denied")
    return (found.groupBy(day_of(F.col("dt")).alias("dt_date"))
            .agg(F.count(F.lit(1)).alias("denials"), F.count("top_up").alias("topped_up"),
                 F.count(F.when(F.col("largest") >= F.col("amount_oper"), True)).alias("recovered")))
