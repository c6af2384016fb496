"""Daily sums of journal amounts per country, day and operation type.

The sums are plain, unsigned and unconverted: direction is ignored and the
currencies of different users are added together as stored. The country (and
currency) is the user's current one; journal rows of unknown users drop out.
Country and type ids are kept even when absent from their dimension tables.

Journal rows are first summed per (user, day, type) with map-side partial
aggregation, so a user holding a large share of all rows reaches the join with
``users`` as a handful of rows per day instead of one row per operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timecols import day_of, in_days
from ledgerline.schemas import SUM_MONEY

KEY = ["id_country", "dt_date", "id_type_oper"]


def daily_aggregates_span(ops: DataFrame, users: DataFrame, from_day, to_day,
                          by_currency: bool = False) -> DataFrame:
    """Daily sums for every day from from_day to to_day, inclusive.

    With ``by_currency`` the user's currency joins the key, so that a later
    report can convert each sum; summing over the currency gives the plain sums.
    """
    per_user = (ops.filter(in_days(F.col("dt"), from_day, to_day))
                .withColumn("dt_date", day_of(F.col("dt")))
                .groupBy("id_user", "dt_date", "id_type_oper")
                .agg(F.sum("amount_oper").alias("amount")))
    user_cols = ["id_user", "id_country"] + (["id_currency"] if by_currency else [])
    joined = per_user.join(users.select(*user_cols), "id_user")
    key = KEY + (["id_currency"] if by_currency else [])
    return (joined.groupBy(*key)
            .agg(F.sum("amount").cast(SUM_MONEY).alias("amount_aggregate")))


def daily_aggregates(ops: DataFrame, users: DataFrame, day) -> DataFrame:
    """Daily sums of one calendar day."""
    return daily_aggregates_span(ops, users, day, day)


def latest_sums(stored: DataFrame) -> DataFrame:
    """Stored per-currency daily sums with one row per key: a later run, with a greater id, replaces an earlier one."""
    return (stored.groupBy(*KEY, "id_currency")
            .agg(F.max_by("amount_aggregate", "id_aggr_cur").alias("amount_aggregate")))


def upsert_aggregates(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh sums into stored ones on the natural key.

    A stored key that has a fresh row is replaced (never summed), however many
    times it was stored; fresh keys are inserted once; every other stored row,
    repeats included, stays unchanged. Upserting the same rows twice changes
    nothing.
    """
    kept = existing.select(*KEY, "amount_aggregate").join(fresh.select(*KEY), KEY, "left_anti")
    return kept.unionByName(fresh.select(*KEY, "amount_aggregate"))


def aggregate_duplicates(stored: DataFrame) -> DataFrame:
    """Natural keys stored more than once, the trace of a night aggregated twice."""
    return (stored.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("stored_rows"),
                 F.min("amount_aggregate").alias("min_amount"),
                 F.max("amount_aggregate").alias("max_amount"),
                 F.min("id_aggr_oper").alias("first_id"),
                 F.max("id_aggr_oper").alias("last_id"))
            .filter(F.col("stored_rows") >= 2))


def aggregate_drift(stored: DataFrame, ops: DataFrame, users: DataFrame) -> DataFrame:
    """Keys where stored daily sums disagree with sums recomputed from the journal.

    Only days that have at least one stored row are compared. The journal is
    read for the stored days' range only, then restricted to the stored days.
    """
    stored_sums = (stored.groupBy(*KEY)
                   .agg(F.sum("amount_aggregate").cast(SUM_MONEY).alias("stored_amount"),
                        F.count(F.lit(1)).alias("stored_rows")))
    bounds = stored.agg(F.min("dt_date").alias("lo"), F.max("dt_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return stored_sums.select(*KEY, "stored_amount", "stored_rows",
                                  F.lit(None).cast(SUM_MONEY).alias("fresh_amount")).limit(0)
    stored_days = stored.select("dt_date").distinct()
    fresh = (daily_aggregates_span(ops, users, bounds["lo"], bounds["hi"])
             .join(stored_days, "dt_date", "left_semi")
             .withColumnRenamed("amount_aggregate", "fresh_amount"))
    both = stored_sums.join(fresh, KEY, "full_outer")
    return (both.filter(~F.col("stored_amount").eqNullSafe(F.col("fresh_amount")))
            .select(*KEY, "stored_amount",
                    F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
                    "fresh_amount"))


def missing_aggregate_days(ops: DataFrame, stored: DataFrame) -> DataFrame:
    """Days with journal rows but no stored daily sums, with their journal row count."""
    per_day = (ops.select(day_of(F.col("dt")).alias("dt_date"))
               .groupBy("dt_date").agg(F.count(F.lit(1)).alias("operations")))
    return per_day.join(stored.select("dt_date").distinct(), "dt_date", "left_anti")
