"""Turnover and commission reports in the base currency.

Measures: ``amount_no_comiss_rub`` is the sum of net values, ``amount_comiss_rub``
of commissions and ``amount_rub`` of gross values. Countries group by their
stored name, exactly (case, spaces and accents count; equal names merge; NULL
names form one group shown as NULL). Type 1 is labelled ``Deposit`` and every
other type ``Withdrawal``, each type on its own row. Subtotals carry ``TOTAL``
as the type label and the grand total is (``TOTAL``, ``TOTAL``). Ranges with no
rows give no rows, not even totals. Every rollup is one Expand and one hash
aggregate with partial aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.functions.timecols import as_date, as_datetime, day_of, in_days, midnight, ntz
from ledgerline.operators.activity import user_daily_activity
from ledgerline.operators.aggregates import daily_aggregates_span, latest_sums
from ledgerline.operators.quality import canonical_country_names
from ledgerline.operators.valuation import add_values, value_operations
from ledgerline.sources import Ledger

REPORT_RANGE = ("2026-03-05 12:00:00", "2026-03-20 12:00:00")
MEASURES = ["amount_rub", "amount_comiss_rub", "amount_no_comiss_rub"]


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def rollup_report(valued: DataFrame, prefix: Sequence[str] = ()) -> DataFrame:
    """Roll valued rows up by country name and type, with subtotals and a total.

    ``prefix`` columns (a tier or a day) lead the rollup and are never totalled
    across: each prefix value gets its own subtotals and total.
    """
    keys = [*prefix, "name_country", "id_type_oper"]
    rolled = valued.rollup(*keys).agg(
        *[F.grouping(c).alias(f"_g_{c}") for c in keys],
        F.sum("gross").alias("amount_rub"),
        F.sum("commission").alias("amount_comiss_rub"),
        F.sum("net").alias("amount_no_comiss_rub"))
    for c in prefix:
        rolled = rolled.filter(F.col(f"_g_{c}") == 0)
    country = F.when(F.col("_g_name_country") == 1, F.lit("TOTAL")).otherwise(F.col("name_country"))
    oper = (F.when(F.col("_g_id_type_oper") == 1, F.lit("TOTAL"))
            .when(F.col("id_type_oper") == 1, F.lit("Deposit"))
            .otherwise(F.lit("Withdrawal")))
    return rolled.select(*prefix, country.alias("country_name"), oper.alias("oper_name"), *MEASURES)


def _with_country(valued: DataFrame, countries: DataFrame) -> DataFrame:
    return valued.join(countries.select("id_country", "name_country"), "id_country")


def country_report(ops: DataFrame, users: DataFrame, countries: DataFrame, currencies: DataFrame,
                   type_opers: DataFrame, p_from, p_to) -> DataFrame:
    """Base-currency turnover per country name and type for p_from <= dt <= p_to, rolled up."""
    spark = ops.sparkSession
    if p_from is None or p_to is None:
        return _empty(spark, "country_name string, oper_name string, amount_rub decimal(38,10), "
                             "amount_comiss_rub decimal(38,10), amount_no_comiss_rub decimal(38,6)")
    in_range = ops.filter((F.col("dt") >= ntz(p_from)) & (F.col("dt") <= ntz(p_to)))
    valued = _with_country(value_operations(in_range, users, currencies, type_opers), countries)
    return rollup_report(valued)


def country_report_collated(ops: DataFrame, users: DataFrame, countries: DataFrame, currencies: DataFrame,
                            type_opers: DataFrame, p_from, p_to) -> DataFrame:
    """The country report with names grouped ignoring case, accents and outer spaces.

    Spelling variants of one country, which the stored-name report splits into
    separate rows, form one row here under one display name.
    """
    return country_report(ops, users, canonical_country_names(countries), currencies, type_opers, p_from, p_to)


def country_report_by_day(ops: DataFrame, users: DataFrame, countries: DataFrame, currencies: DataFrame,
                          type_opers: DataFrame, from_day, to_day) -> DataFrame:
    """The country report for each calendar day from from_day to to_day, one rollup per day."""
    in_range = ops.filter(in_days(F.col("dt"), from_day, to_day))
    valued = _with_country(value_operations(in_range, users, currencies, type_opers), countries)
    return rollup_report(valued.withColumn("dt_date", day_of(F.col("dt"))), prefix=["dt_date"])


def tiered_report(ops: DataFrame, aggregates: DataFrame, users: DataFrame, countries: DataFrame,
                  currencies: DataFrame, type_opers: DataFrame, p_from, p_to) -> DataFrame:
    """A range report in three tiers, each rolled up on its own and tagged ``tier``.

    head: journal rows with p_from <= dt < least(p_to, date(p_from) + 1 day);
    middle: stored daily sums with date(p_from) + 1 day <= dt_date < date(p_to),
    taken unconverted; tail: journal rows with date(p_to) <= dt <= p_to, only
    when the two dates differ. Journal rows are valued by multiplying by the
    rate. A same-day range leaves out dt = p_to, and a range reversed across
    days still yields its tail; both are properties of this report, which the
    merged report corrects.
    """
    spark = ops.sparkSession
    if p_from is None or p_to is None:
        return _empty(spark, "tier string, country_name string, oper_name string, "
                             "amount_rub decimal(38,11), amount_comiss_rub decimal(38,11), "
                             "amount_no_comiss_rub decimal(38,7)")
    start, end = as_datetime(p_from), as_datetime(p_to)
    next_midnight = midnight(start.date()) + _dt.timedelta(days=1)
    head_end = min(end, next_midnight)
    dt = F.col("dt")
    head = (dt >= ntz(start)) & (dt < ntz(head_end))
    edges_filter = head
    tier = F.when(head, F.lit("head"))
    if end.date() != start.date():
        tail = (dt >= ntz(midnight(end.date()))) & (dt <= ntz(end))
        edges_filter = head | tail
        tier = tier.when(tail, F.lit("tail"))
    edge_rows = (ops.filter(edges_filter)
                 .select("id_operation", "dt", "id_user", "id_type_oper", "amount_oper")
                 .withColumn("tier", tier))
    edge_valued = (edge_rows.join(users.select("id_user", "id_currency", "id_country"), "id_user")
                   .join(currencies.select("id_currency", "base_rate"), "id_currency")
                   .join(type_opers.select("id_type_oper", F.col("commission").alias("commission_pct")),
                         "id_type_oper"))
    edge_valued = add_values(edge_valued, "amount_oper", "multiply")
    middle = (aggregates
              .filter((F.col("dt_date") >= F.lit(next_midnight.date())) & (F.col("dt_date") < F.lit(end.date())))
              .join(type_opers.select("id_type_oper", F.col("commission").alias("commission_pct")),
                    "id_type_oper")
              .withColumn("tier", F.lit("middle")))
    middle = add_values(middle, "amount_aggregate", "none")
    columns = ["tier", "id_country", "id_type_oper", "net", "commission", "gross"]
    rows = edge_valued.select(*columns).unionByName(middle.select(*columns))
    return rollup_report(_with_country(rows, countries), prefix=["tier"])


def tiered_report_merged(ops: DataFrame, daily_by_currency: DataFrame, users: DataFrame,
                         countries: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                         p_from, p_to) -> DataFrame:
    """One rollup over raw edge days and per-currency daily sums in between.

    Edge rows are journal rows with p_from <= dt <= p_to on the dates of p_from
    and p_to, valued per row by dividing by the rate. Days strictly between are
    read from per-currency daily sums, each valued by dividing its sum by the
    currency's rate. The result equals the country report whenever those
    quotients are exact at 6 decimals, and always for a same-day range; a
    reversed range gives no rows. Only two days of raw journal are read,
    whatever the length of the range.
    """
    spark = ops.sparkSession
    start, end = as_datetime(p_from), as_datetime(p_to)
    if start is None or end is None or start > end:
        return _empty(spark, "country_name string, oper_name string, amount_rub decimal(38,10), "
                             "amount_comiss_rub decimal(38,10), amount_no_comiss_rub decimal(38,6)")
    dt = F.col("dt")
    edge_days = in_days(dt, start.date(), start.date()) | in_days(dt, end.date(), end.date())
    edges = ops.filter((dt >= ntz(start)) & (dt <= ntz(end)) & edge_days)
    edge_valued = value_operations(edges, users, currencies, type_opers)
    middle = (daily_by_currency
              .filter((F.col("dt_date") > F.lit(start.date())) & (F.col("dt_date") < F.lit(end.date())))
              .join(currencies.select("id_currency", "base_rate"), "id_currency")
              .join(type_opers.select("id_type_oper", F.col("commission").alias("commission_pct")),
                    "id_type_oper"))
    middle = add_values(middle, "amount_aggregate", "divide")
    columns = ["id_country", "id_type_oper", "net", "commission", "gross"]
    rows = edge_valued.select(*columns).unionByName(middle.select(*columns))
    return rollup_report(_with_country(rows, countries))


def user_report(ops: DataFrame, users: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                p_from, p_to, id_user: int) -> DataFrame:
    """One user's base-currency turnover per operation type, labelled by the type's name."""
    mine = ops.filter((F.col("id_user") == F.lit(id_user))
                      & (F.col("dt") >= ntz(p_from)) & (F.col("dt") <= ntz(p_to)))
    # Ids are unique, so this side is one row.
    owner = F.broadcast(users.filter(F.col("id_user") == F.lit(id_user)))
    per_type = user_report_all(mine, owner, currencies, type_opers, p_from, p_to)
    return per_type.drop("id_user", "id_type_oper")


def user_report_all(ops: DataFrame, users: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                    p_from, p_to) -> DataFrame:
    """The per-type user report for every user at once."""
    in_range = ops.filter((F.col("dt") >= ntz(p_from)) & (F.col("dt") <= ntz(p_to)))
    valued = value_operations(in_range, users, currencies, type_opers, type_columns=["name_oper"])
    return (valued.groupBy("id_user", "id_type_oper", "name_oper")
            .agg(F.sum("gross").alias("amount_rub"),
                 F.sum("commission").alias("amount_comiss_rub"),
                 F.sum("net").alias("amount_no_comiss_rub")))


def commission_revenue(ops: DataFrame, users: DataFrame, currencies: DataFrame,
                       type_opers: DataFrame) -> DataFrame:
    """Commission and net earned in the base currency per day and operation type."""
    valued = value_operations(ops, users, currencies, type_opers, type_columns=["name_oper"])
    return (valued.withColumn("dt_date", day_of(F.col("dt")))
            .groupBy("dt_date", "id_type_oper", "name_oper")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.sum("net").alias("net_base"),
                 F.sum("commission").alias("commission_base"))
            .select("dt_date", "id_type_oper", "name_oper", "operations", "net_base", "commission_base"))


def currency_turnover(ops: DataFrame, users: DataFrame) -> DataFrame:
    """Unconverted daily credits and debits per user currency."""
    joined = user_daily_activity(ops).join(users.select("id_user", "id_currency"), "id_user")
    return (joined.groupBy("dt_date", "id_currency")
            .agg(F.sum("operations").alias("operations"), F.sum("credited").cast("decimal(38,2)").alias("credited"),
                 F.sum("debited").cast("decimal(38,2)").alias("debited")))


def large_operations(ops: DataFrame, users: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                     threshold="1000000") -> DataFrame:
    """Journal operations whose net base-currency value reaches ``threshold``."""
    valued = value_operations(ops, users, currencies, type_opers)
    return (valued.filter(F.col("net") >= F.lit(threshold).cast("decimal(28,6)"))
            .select("id_operation", "id_user", "dt", "amount_oper", "id_currency", "net"))


def top_users_by_turnover(ops: DataFrame, users: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                          p_from, p_to, k: int = 100) -> DataFrame:
    """The k users with the largest net base-currency turnover in the range.

    Ranked by turnover descending, then id_user ascending. The cut is a
    per-partition top-k merged on one task, so only k rows per partition move.
    """
    in_range = ops.filter((F.col("dt") >= ntz(p_from)) & (F.col("dt") <= ntz(p_to)))
    valued = value_operations(in_range, users, currencies, type_opers).filter(F.col("net").isNotNull())
    per_user = valued.groupBy("id_user").agg(F.sum("net").alias("turnover"),
                                             F.count(F.lit(1)).alias("operations"))
    best = per_user.orderBy(F.col("turnover").desc(), F.col("id_user").asc()).limit(k)
    order = Window.orderBy(F.col("turnover").desc(), F.col("id_user").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "id_user", "turnover",
                       "operations")


def balances_by_country(users: DataFrame, countries: DataFrame, currencies: DataFrame) -> DataFrame:
    """Stored balances per country name in the base currency, with a grand total."""
    joined = (users.select("id_user", "user_balance", "id_currency", "id_country")
              .join(countries.select("id_country", "name_country"), "id_country")
              .join(currencies.select("id_currency", "base_rate"), "id_currency")
              .withColumn("balance_base", money.net_divide(F.col("user_balance"), F.col("base_rate"))))
    rolled = joined.rollup("name_country").agg(
        F.grouping("name_country").alias("_g"),
        F.count(F.lit(1)).alias("users"),
        F.sum("balance_base").alias("balance_base"))
    name = F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("name_country"))
    return rolled.select(name.alias("country_name"), "users", "balance_base")


def negative_balances(users: DataFrame, currencies: DataFrame) -> DataFrame:
    """Users whose stored balance is below zero, with the value in the base currency."""
    negative = users.filter(F.col("user_balance") < 0).select("id_user", "user_balance", "id_currency")
    return (negative.join(currencies.select("id_currency", "base_rate"), "id_currency", "left")
            .select("id_user", "user_balance", "id_currency",
                    money.net_divide(F.col("user_balance"), F.col("base_rate")).alias("balance_base")))


# Jobs over a data folder; the defaults are the report's standard arguments.

def run_country_report(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                       p_to=REPORT_RANGE[1]) -> DataFrame:
    t = Ledger(spark, data_dir)
    return country_report(t.user_operations, t.users, t.countries_dim, t.currencies_dim,
                          t.type_opers_dim, p_from, p_to)


def run_country_report_collated(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                                p_to=REPORT_RANGE[1]) -> DataFrame:
    t = Ledger(spark, data_dir)
    return country_report_collated(t.user_operations, t.users, t.countries_dim, t.currencies_dim,
                                   t.type_opers_dim, p_from, p_to)


def run_country_report_by_day(spark: SparkSession, data_dir: str, from_day="2026-03-01",
                              to_day="2026-03-28") -> DataFrame:
    t = Ledger(spark, data_dir)
    return country_report_by_day(t.user_operations, t.users, t.countries_dim, t.currencies_dim,
                                 t.type_opers_dim, from_day, to_day)


def run_tiered_report(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                      p_to=REPORT_RANGE[1]) -> DataFrame:
    t = Ledger(spark, data_dir)
    stored = t.operations_aggregates.drop("id_aggr_oper")
    return tiered_report(t.user_operations, stored, t.users, t.countries_dim, t.currencies_dim,
                         t.type_opers_dim, p_from, p_to)


def run_tiered_report_merged(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                             p_to=REPORT_RANGE[1]) -> DataFrame:
    t = Ledger(spark, data_dir)
    middle_first = None if p_from is None else as_date(p_from) + _dt.timedelta(days=1)
    middle_last = None if p_to is None else as_date(p_to) - _dt.timedelta(days=1)
    by_currency = daily_aggregates_span(t.user_operations, t.users, middle_first, middle_last,
                                        by_currency=True)
    return tiered_report_merged(t.user_operations, by_currency, t.users, t.countries_dim,
                                t.currencies_dim, t.type_opers_dim, p_from, p_to)


def run_tiered_report_stored_by_currency(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                                         p_to=REPORT_RANGE[1]) -> DataFrame:
    """The merged report over the stored sums: of the journal, only the first and the last day are read."""
    t = Ledger(spark, data_dir)
    return tiered_report_merged(t.user_operations, latest_sums(t.operations_aggregates_by_currency), t.users,
                                t.countries_dim, t.currencies_dim, t.type_opers_dim, p_from, p_to)


def run_user_report(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0], p_to=REPORT_RANGE[1],
                    id_user: int = 1) -> DataFrame:
    t = Ledger(spark, data_dir)
    return user_report(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim, p_from, p_to,
                       id_user)


def run_user_report_all(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                        p_to=REPORT_RANGE[1]) -> DataFrame:
    t = Ledger(spark, data_dir)
    return user_report_all(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim, p_from, p_to)


def run_value_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return value_operations(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim)


def run_value_operations_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return value_operations(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim,
                            fx="multiply")


def run_commission_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return commission_revenue(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim)


def run_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return currency_turnover(t.user_operations, t.users)


def run_large_operations(spark: SparkSession, data_dir: str, threshold="1000000") -> DataFrame:
    t = Ledger(spark, data_dir)
    return large_operations(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim, threshold)


def run_top_users_by_turnover(spark: SparkSession, data_dir: str, p_from=REPORT_RANGE[0],
                              p_to=REPORT_RANGE[1], k: int = 100) -> DataFrame:
    t = Ledger(spark, data_dir)
    return top_users_by_turnover(t.user_operations, t.users, t.currencies_dim, t.type_opers_dim,
                                 p_from, p_to, k)


def run_balances_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances_by_country(t.users, t.countries_dim, t.currencies_dim)


def run_negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return negative_balances(t.users, t.currencies_dim)
