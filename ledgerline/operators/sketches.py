"""Approximate and sampled views of the journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_quantiles(ops: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per operation type.

    ``percentile_approx`` keeps a mergeable quantile summary per type and task;
    with ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    quantiles = F.percentile_approx("amount_oper", [0.5, 0.9, 0.99], accuracy)
    return (ops.groupBy("id_type_oper")
            .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("q"))
            .select("id_type_oper", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitter_users(ops: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all journal rows, with their row counts.

    Counts per user are exact partial aggregates, which is cheaper than a
    sketch here and within any tolerance; the total is one number on the driver.
    """
    total = ops.count()
    counts = ops.groupBy("id_user").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.filter(F.col("rows_estimate") >= F.lit(share * total))
