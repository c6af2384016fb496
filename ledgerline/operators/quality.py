"""Checks of the journal and the dimension tables: what the reports drop and why."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package


def orphan_operations(ops: DataFrame, users: DataFrame, type_opers: DataFrame, currencies: DataFrame,
                      countries: DataFrame) -> DataFrame:
    """Journal rows the inner-joined reports silently drop, with the missing link flagged."""
    joined = (ops.select("id_operation", "id_user", "id_type_oper")
              .join(users.select("id_user", "id_currency", "id_country", F.lit(True).alias("_user")),
                    "id_user", "left")
              .join(type_opers.select("id_type_oper", F.lit(True).alias("_type")), "id_type_oper", "left")
              .join(currencies.select("id_currency", F.lit(True).alias("_currency")), "id_currency", "left")
              .join(countries.select("id_country", F.lit(True).alias("_country")), "id_country", "left"))
    user_known = F.col("_user").isNotNull()
    flags = joined.select(
        "id_operation", "id_user", "id_type_oper",
        (~user_known).alias("unknown_user"),
        F.col("_type").isNull().alias("unknown_type"),
        F.when(user_known, F.col("_currency").isNull()).alias("unknown_currency"),
        F.when(user_known, F.col("_country").isNull()).alias("unknown_country"))
    return flags.filter(F.col("unknown_user") | F.col("unknown_type")
                        | F.coalesce(F.col("unknown_currency"), F.lit(False))
                        | F.coalesce(F.col("unknown_country"), F.lit(False)))


def direction_mismatches(ops: DataFrame, type_opers: DataFrame) -> DataFrame:
    """Journal rows whose stored direction differs from their type's current direction."""
    return (ops.select("id_operation", "id_type_oper", "direction")
            .join(type_opers.select("id_type_oper", F.col("direction").alias("type_direction")), "id_type_oper")
            .filter(F.col("direction") != F.col("type_direction"))
            .select("id_operation", "id_type_oper", "direction", "type_direction"))


def fx_rate_gaps(currencies: DataFrame, users: DataFrame, ops: DataFrame) -> DataFrame:
    """Currencies that cannot be converted, with the users and journal rows holding them.

    Journal rows are counted per user first, so the join to users sees one row
    per user however busy it is.
    """
    known = currencies.select("id_currency", "name_currency", "base_rate", F.lit(True).alias("_known"))
    held = users.groupBy("id_currency").agg(F.count(F.lit(1)).alias("users"))
    per_user_ops = ops.groupBy("id_user").agg(F.count(F.lit(1)).alias("n"))
    ops_per_currency = (per_user_ops.join(users.select("id_user", "id_currency"), "id_user")
                        .groupBy("id_currency").agg(F.sum("n").alias("operations")))
    issue = (F.when(F.col("_known").isNull(), F.lit("unknown currency"))
             .when(F.col("base_rate").isNull(), F.lit("null rate"))
             .when(F.col("base_rate") == 0, F.lit("zero rate")))
    every = known.join(held, "id_currency", "full_outer")
    return (every.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .join(ops_per_currency, "id_currency", "left")
            .select("id_currency", "name_currency", "base_rate", "issue",
                    F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce(F.col("operations"), F.lit(0)).cast("bigint").alias("operations")))


def normalize_name(name: str | None) -> str | None:
    """Compatibility decomposition, combining marks removed, outer white space trimmed, case folded."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.strip().casefold()


def with_normalized_name(countries: DataFrame) -> DataFrame:
    """Countries with ``normalized_name``, their name with case, accents and outer spaces ignored."""
    ship_package(countries.sparkSession)

    @F.pandas_udf("string")
    def normalized(names: pd.Series) -> pd.Series:
        return names.map(normalize_name, na_action="ignore")

    return countries.withColumn("normalized_name", normalized(F.col("name_country")))


def canonical_country_names(countries: DataFrame) -> DataFrame:
    """Countries with one display name for all spellings that differ in case, accents or outer spaces only.

    Spellings are compared by the collation UNICODE_CI_AI; the first of them in binary order, without outer spaces, is shown.
    NULL names stay NULL.
    """
    named = countries.select("id_country", F.trim("name_country").alias("spelling"))
    named = named.withColumn("name", F.collate("spelling", "UNICODE_CI_AI"))
    shown = named.groupBy("name").agg(F.min("spelling").alias("name_country"))
    return named.join(shown, "name", "left").select("id_country", "name_country")



def country_name_collisions(countries: DataFrame) -> DataFrame:
    """Normalized country names held by two or more ids, with the ids and stored names."""
    named = with_normalized_name(countries.filter(F.col("name_country").isNotNull()))
    return (named.groupBy("normalized_name")
            .agg(F.array_sort(F.collect_set("id_country")).alias("ids"),
                 F.array_sort(F.collect_set("name_country")).alias("names"))
            .filter(F.size("ids") >= 2))


def dimension_checks(countries: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                     users: DataFrame) -> DataFrame:
    """One row per rule the ledger jobs rely on, with the number of rows breaking it."""
    def count_where(df: DataFrame, condition) -> F.Column:
        return F.count(F.when(condition, True))

    shared_names = (countries.filter(F.col("name_country").isNotNull())
                    .groupBy("name_country").agg(F.count_distinct("id_country").alias("ids"),
                                                 F.count(F.lit(1)).alias("rows"))
                    .agg(F.coalesce(F.sum(F.when(F.col("ids") >= 2, F.col("rows"))), F.lit(0)).alias("v")))
    parts = [
        countries.agg(count_where(countries, F.col("name_country").isNull()).alias("v"))
        .select(F.lit("countries").alias("table_name"), F.lit("null_name").alias("check_name"), "v"),
        shared_names.select(F.lit("countries"), F.lit("duplicate_name"), "v"),
        currencies.agg(count_where(currencies, F.col("base_rate").isNull()).alias("v"))
        .select(F.lit("currencies"), F.lit("null_rate"), "v"),
        currencies.agg(count_where(currencies, F.col("base_rate") == 0).alias("v"))
        .select(F.lit("currencies"), F.lit("zero_rate"), "v"),
        currencies.agg(count_where(currencies, F.col("name_currency").isNull()).alias("v"))
        .select(F.lit("currencies"), F.lit("null_name"), "v"),
        type_opers.agg(count_where(type_opers, F.col("name_oper").isNull()).alias("v"))
        .select(F.lit("type_opers"), F.lit("null_name"), "v"),
        type_opers.agg(count_where(type_opers, F.col("commission").isNull()).alias("v"))
        .select(F.lit("type_opers"), F.lit("null_commission"), "v"),
        type_opers.agg(count_where(type_opers, ~F.col("direction").isin(1, -1) | F.col("direction").isNull())
                       .alias("v")).select(F.lit("type_opers"), F.lit("bad_direction"), "v"),
        users.agg(count_where(users, F.col("user_balance").isNull()).alias("v"))
        .select(F.lit("users"), F.lit("null_balance"), "v"),
        users.join(currencies.select("id_currency"), "id_currency", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("users"), F.lit("unknown_currency"), "v"),
        users.join(countries.select("id_country"), "id_country", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("users"), F.lit("unknown_country"), "v"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result.select("table_name", "check_name", F.col("v").cast("bigint").alias("violations"))
