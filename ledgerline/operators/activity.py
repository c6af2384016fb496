"""User activity metrics over the journal.

Journal rows are reduced to one row per (user, day) or (user, week) with
partial aggregation before any join or distinct count, so a user with a large
share of all operations reaches later shuffles as a handful of rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timecols import as_datetime, day_of, ntz


def week_monday(day: Column) -> Column:
    """The Monday of the Monday-to-Sunday week holding ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def user_daily_activity(ops: DataFrame) -> DataFrame:
    """Per user and day: operations, credited and debited amounts and the signed net flow."""
    zero = F.lit(0).cast("decimal(19,2)")
    return (ops.groupBy("id_user", day_of(F.col("dt")).alias("dt_date"))
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.sum(F.when(F.col("direction") == 1, F.col("amount_oper")).otherwise(zero))
                 .cast("decimal(38,2)").alias("credited"),
                 F.sum(F.when(F.col("direction") == -1, F.col("amount_oper")).otherwise(zero))
                 .cast("decimal(38,2)").alias("debited"),
                 F.sum(F.col("amount_oper") * F.col("direction")).cast("decimal(38,2)").alias("net_flow")))


def _user_days(ops: DataFrame, users: DataFrame) -> DataFrame:
    days = ops.select("id_user", day_of(F.col("dt")).alias("dt_date")).distinct()
    return days.join(users.select("id_user", "id_country"), "id_user")


def daily_active_users(ops: DataFrame, users: DataFrame) -> DataFrame:
    """Exact distinct active users per day and the user's country."""
    return (_user_days(ops, users).groupBy("dt_date", "id_country")
            .agg(F.count(F.lit(1)).alias("active_users")))


def approx_daily_active_users(ops: DataFrame, users: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active users per day and country from mergeable HLL sketches.

    The journal is reduced to users' days; each task then builds one sketch per (day, country); with ``lg_config_k`` 14 the relative standard error is below 1%.
    Small groups are held as exact coupon lists inside the sketch, and the
    estimate is rounded to a whole number of users.
    """
    return (_user_days(ops, users).groupBy("dt_date", "id_country")
            .agg(F.hll_sketch_agg("id_user", lg_config_k).alias("sketch"))
            .select("dt_date", "id_country",
                    F.round(F.hll_sketch_estimate("sketch")).cast("double").alias("active_users_estimate")))


def dormant_users(users: DataFrame, ops: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Users with no operation in the ``days`` before ``as_of``, with their last activity and balance."""
    end = as_datetime(as_of)
    start = end - _dt.timedelta(days=days)
    last = ops.filter(F.col("dt") < ntz(end)).groupBy("id_user").agg(F.max("dt").alias("last_activity"))
    return (users.select("id_user", "user_balance").join(last, "id_user", "left")
            .filter(F.col("last_activity").isNull() | (F.col("last_activity") < ntz(start)))
            .select("id_user", "last_activity", "user_balance"))


def user_activity_span(ops: DataFrame) -> DataFrame:
    """Per user in the journal: first and last operation, operations and active days."""
    per_day = (ops.groupBy("id_user", day_of(F.col("dt")).alias("dt_date"))
               .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
                    F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("id_user")
            .agg(F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"),
                 F.sum("n").cast("bigint").alias("operations"),
                 F.count(F.lit(1)).alias("active_days")))


def user_cohort_retention(ops: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in that and each later week."""
    weeks = ops.select("id_user", week_monday(day_of(F.col("dt"))).alias("week")).distinct()
    cohorts = weeks.groupBy("id_user").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(cohorts, "id_user")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users",
                                                    "cohort_size")


def double_postings(ops: DataFrame, span_hours: int = 24) -> DataFrame:
    """Operations that repeat the one before them, alike in user, type, direction and amount, within ``span_hours``.

    Each comes with the id of the row just before it and of the first row of its chain of repeats. Rows are ordered by day
    of a series, and a small table of days carries the last row and the last first row over, so a series may be of any
    length without landing in one task.
    """
    series = ["id_user", "id_type_oper", "direction", "amount_oper"]
    rows = ops.withColumn("day", day_of(F.col("dt"))).withColumn("self", F.struct("dt", "id_operation")).repartition(*series, "day")
    in_day = Window.partitionBy(*series, "day").orderBy("self")
    over_days = Window.partitionBy(*series).orderBy("day")
    last = (rows.groupBy(*series, "day").agg(F.max("self").alias("last"))
            .select(*series, "day", F.lag("last").over(over_days).alias("carried")))
    rows = (rows.join(last, [*series, "day"]).withColumn("previous", F.coalesce(F.lag("self").over(in_day), "carried")))
    repeats = F.coalesce(F.col("dt") <= F.col("previous.dt") + F.make_dt_interval(F.lit(0), F.lit(span_hours)), F.lit(False))
    rows = rows.withColumn("start", F.when(~repeats, F.col("self")))
    starts = (rows.groupBy(*series, "day").agg(F.max("start").alias("start"))
              .select(*series, "day", F.max("start").over(over_days.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_start")))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(starts, [*series, "day"]).withColumn("first", F.coalesce(F.max("start").over(so_far), "earlier_start"))
            .where(F.col("start").isNull())
            .select("id_operation", "id_user", "id_type_oper", "amount_oper", "dt", F.col("previous.id_operation").alias("previous_id"),
                    F.col("first.id_operation").alias("first_id")))
