"""Jobs over a data folder for balances, checks, activity, sketches and models.

Each reads the ledger tables with their declared schemas and returns the
result DataFrame; the defaults are the standard arguments of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import activity, balances, intake, models, quality, sketches
from ledgerline.sources import Ledger


def run_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances.balance_history(t.user_operations, t.users)


def run_end_of_day_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances.end_of_day_balances(t.user_operations, t.users)


def run_balance_as_of(spark: SparkSession, data_dir: str, at="2026-03-15 00:00:00") -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances.balance_as_of(t.users, t.user_operations, at)


def run_balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances.balance_reconciliation(t.users, t.user_operations)


def run_orphan_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return quality.orphan_operations(t.user_operations, t.users, t.type_opers_dim, t.currencies_dim,
                                     t.countries_dim)


def run_direction_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return quality.direction_mismatches(t.user_operations, t.type_opers_dim)


def run_fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return quality.fx_rate_gaps(t.currencies, t.users, t.user_operations)


def run_country_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_name_collisions(Ledger(spark, data_dir).countries)


def run_dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return quality.dimension_checks(t.countries, t.currencies, t.type_opers, t.users)


def run_redelivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.redelivered_requests(Ledger(spark, data_dir).requests)


def run_late_requests(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    return intake.late_requests(Ledger(spark, data_dir).requests, threshold_seconds)


def run_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.hourly_load(Ledger(spark, data_dir).requests)


def run_velocity_alerts(spark: SparkSession, data_dir: str, span_seconds: int = 60,
                        min_requests: int = 5) -> DataFrame:
    return intake.velocity_alerts(Ledger(spark, data_dir).requests, span_seconds, min_requests)


def run_user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_daily_activity(Ledger(spark, data_dir).user_operations)


def run_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return activity.daily_active_users(t.user_operations, t.users)


def run_approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return activity.approx_daily_active_users(t.user_operations, t.users)


def run_double_postings(spark: SparkSession, data_dir: str, span_hours: int = 24) -> DataFrame:
    return activity.double_postings(Ledger(spark, data_dir).user_operations, span_hours)


def run_dormant_users(spark: SparkSession, data_dir: str, as_of="2026-03-29 00:00:00",
                      days: int = 14) -> DataFrame:
    t = Ledger(spark, data_dir)
    return activity.dormant_users(t.users, t.user_operations, as_of, days)


def run_user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_span(Ledger(spark, data_dir).user_operations)


def run_user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_cohort_retention(Ledger(spark, data_dir).user_operations)


def run_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.amount_quantiles(Ledger(spark, data_dir).user_operations)


def run_heavy_hitter_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_users(Ledger(spark, data_dir).user_operations, share)


def run_denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return models.denial_risk(t.requests, t.users, t.type_opers_dim)


def run_turnover_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    t = Ledger(spark, data_dir)
    return models.turnover_forecast(t.user_operations, t.users, t.countries_dim, t.currencies_dim, horizon)


def run_amount_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return models.amount_anomaly_scores(t.user_operations, t.users)


def run_user_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = Ledger(spark, data_dir)
    return models.user_segments(t.user_operations, t.users, t.log_users, k)


def run_trial_balance(spark: SparkSession, data_dir: str, from_day="2026-03-01", to_day="2026-03-28") -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances.trial_balance(t.users, t.user_operations, from_day, to_day)


def run_account_statements(spark: SparkSession, data_dir: str, from_day="2026-03-08",
                           to_day="2026-03-21") -> DataFrame:
    t = Ledger(spark, data_dir)
    return balances.account_statements(t.users, t.user_operations, t.type_opers_dim, from_day, to_day)
