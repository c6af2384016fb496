"""Checks and load metrics over the raw posting requests.

Requests count once per request_id: redelivered copies are identical in every
column, so they are collapsed before counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timecols import day_of, epoch_micros, wall_clock
from ledgerline.operators.posting import distinct_requests

_MICROS = 1_000_000


def redelivered_requests(requests: DataFrame) -> DataFrame:
    """Request ids carried by two or more rows, with the number of distinct versions.

    Rows are first counted per distinct row (NULLs compare equal in grouping),
    then per request id, so the work is two partial aggregations.
    """
    columns = requests.columns
    per_version = requests.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_version.groupBy("request_id")
            .agg(F.sum("_rows").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") >= 2))


def late_requests(requests: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per day of dt: requests, those arriving more than the threshold late, and the longest delay."""
    delay = epoch_micros(F.col("received_at")) - epoch_micros(F.col("dt"))
    rows = (requests.select("request_id", "dt", "received_at").dropDuplicates(["request_id"])
            .select(day_of(F.col("dt")).alias("dt_date"), delay.alias("delay")))
    return (rows.groupBy("dt_date")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("delay") > threshold_seconds * _MICROS, True)).alias("late_requests"),
                 F.max(F.floor(F.col("delay") / _MICROS)).cast("bigint").alias("max_delay_seconds")))


def hourly_load(requests: DataFrame) -> DataFrame:
    """Requests and requested amount per day, hour of day and operation type."""
    rows = distinct_requests(requests)
    return (rows.groupBy(day_of(F.col("dt")).alias("dt_date"), F.hour("dt").alias("hour"), "id_type_oper")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("amount_oper").cast("decimal(38,2)").alias("amount")))


def velocity_alerts(requests: DataFrame, span_seconds: int = 60, min_requests: int = 5) -> DataFrame:
    """Users with at least ``min_requests`` requests within ``span_seconds`` of one of their requests.

    For a request r the count covers the user's requests with r.dt <= dt <= r.dt + span.
    Time is cut into buckets of one span; the window of r then touches only r's
    bucket and the next one. Each request appears as a data row in its bucket
    and as a probe row in the next bucket, and windows partitioned by
    (user, bucket) count both parts. No pair of requests is ever formed, and a
    busy user is spread over as many partitions as it has active buckets.
    """
    span = span_seconds * _MICROS
    t = epoch_micros(F.col("dt"))
    base = (distinct_requests(requests).filter(F.col("id_user").isNotNull())
            .select("id_user", "request_id", t.alias("t"))
            .withColumn("bucket", F.floor(F.col("t") / span)))
    data = base.select("id_user", "bucket", "t", "request_id", F.col("t").alias("origin"),
                       F.lit(0).alias("probe"))
    probes = base.select("id_user", (F.col("bucket") + 1).alias("bucket"), (F.col("t") + span).alias("t"),
                         "request_id", F.col("t").alias("origin"), F.lit(1).alias("probe"))
    rows = data.unionByName(probes)
    is_data = (F.col("probe") == 0).cast("long")
    part = Window.partitionBy("id_user", "bucket")
    up_to = part.orderBy("t", "probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = part.orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select(
        "id_user", "request_id", "origin",
        F.when(F.col("probe") == 1, F.sum(is_data).over(up_to))
        .otherwise(F.sum(is_data).over(from_here)).alias("part_count"))
    per_request = (counted.groupBy("id_user", "request_id", "origin")
                   .agg(F.sum("part_count").alias("cnt")))
    best = per_request.groupBy("id_user").agg(F.max(F.struct(F.col("cnt"), (-F.col("origin")).alias("neg"))).alias("b"))
    return (best.select("id_user", F.col("b.cnt").cast("bigint").alias("max_requests"),
                        wall_clock(F.timestamp_micros(-F.col("b.neg"))).alias("burst_start"))
            .filter(F.col("max_requests") >= min_requests))
