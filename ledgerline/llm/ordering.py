"""Running totals and ranks inside groups of any size, computed in buckets so that no task holds a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKETS = 1024


def hash_bucket(*columns: str | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def running_total(df: DataFrame, group: list[str], bucket: Column, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group, 0 for the first.

    Rows are taken by ``bucket`` and then by ``order``, so ``bucket`` must rise with the wanted order or be a hash
    where any fixed order will do. Each task orders one bucket of one group; the totals of whole buckets are
    added from a table with one row per group and bucket. NULL is a group key like any other. ``df`` is read
    twice, so pass a stored table or a cheap one.
    """
    marked = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (marked.groupBy(*group, "_bucket").agg(F.sum(value).alias("_total"))
              .select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_bucket").alias("_of"),
                      F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_earlier")))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group],
                  F.col("_bucket") == F.col("_of"))
    return (marked.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(totals, same)
            .withColumn(name, F.col("_inside") + F.col("_earlier"))
            .drop("_bucket", "_of", "_inside", "_earlier", *[f"_{g}" for g in group]))
