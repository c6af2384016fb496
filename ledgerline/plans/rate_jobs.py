"""A ledger folder's history of exchange rates, and reports that value past days at the rates of those days."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timecols import day_lit
from ledgerline.operators.balances import trial_balance
from ledgerline.operators.revaluation import currency_revaluation
from ledgerline.sources import Ledger, published


def store_rates(spark: SparkSession, folder: str, rates: DataFrame) -> None:
    """Add rates (``dt_date``, ``id_currency``, ``base_rate``) to the folder's history; days stored earlier keep theirs."""
    before = published.latest(spark, folder)
    stored = before.tables.get("rates", {"days": {}})["days"]
    fresh = rates.select(*schemas.DAILY_RATES.fieldNames())
    if stored:
        fresh = fresh.where(~F.col("dt_date").isin(*[F.lit(day).cast("date") for day in stored]))
    added = published.write_days(fresh, f"{folder}/rates/{uuid.uuid4().hex}")
    if added:
        published.publish(spark, folder, before, {"rates": {"days": stored | added}})


def store_current_rates(spark: SparkSession, folder: str, day) -> None:
    """Keep the rates that ``currencies`` holds at present as those of ``day``; a nightly job."""
    current = Ledger(spark, folder).currencies
    store_rates(spark, folder, current.select(day_lit(day).alias("dt_date"), "id_currency", "base_rate"))


def fx_revaluation(spark: SparkSession, folder: str, from_day, to_day) -> DataFrame:
    """Currency gains and losses per day and currency, at the rates stored for each day."""
    t = Ledger(spark, folder)
    rates = published.read_entry(spark, published.latest(spark, folder).tables["rates"], schemas.DAILY_RATES)
    return currency_revaluation(trial_balance(t.users, t.user_operations, from_day, to_day), rates, from_day, to_day)
