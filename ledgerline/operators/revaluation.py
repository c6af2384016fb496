"""Currency gains and losses on the balances held."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timecols import as_date, day_lit

WORTH = "decimal(38,6)"


def rates_in_force(rates: DataFrame, from_day, to_day) -> DataFrame:
    """Each currency's rate on every day of a span, and the rate of the day before as ``previous_rate``.

    A day without a rate of its own keeps the last one stored. A stored NULL counts as a rate.
    """
    first, last = day_lit(as_date(from_day) - _dt.timedelta(days=1)), day_lit(to_day)
    of_currency = Window.partitionBy("id_currency").orderBy("dt_date")
    until = F.coalesce(F.date_sub(F.lead("dt_date").over(of_currency), 1), last)
    spans = rates.select("id_currency", "base_rate", F.greatest("dt_date", first).alias("since"), F.least(until, last).alias("until"))
    days = spans.where(F.col("since") <= F.col("until")).select(
        "id_currency", "base_rate", F.explode(F.sequence("since", "until")).alias("dt_date"))
    return days.select("dt_date", "id_currency", "base_rate", F.lag("base_rate").over(of_currency).alias("previous_rate"))


def worth(amount: Column, rate: Column) -> Column:
    """A sum of money in the base currency, rounded half-up to 6 decimals; NULL for a NULL or zero rate."""
    return F.try_divide(amount.cast("decimal(38,2)"), rate).cast(WORTH)


def currency_revaluation(balances: DataFrame, rates: DataFrame, from_day, to_day) -> DataFrame:
    """Split each day's change in the base-currency worth of all balances into rate changes and money moved.

    ``balances`` holds the opening and closing balance per day and currency, as ``trial_balance`` gives them. What was held when
    the day began gains or loses by the new rate (``revaluation``); the rest of the change was paid in or out (``movement``).
    """
    valued = (balances.join(rates_in_force(rates, from_day, to_day), ["dt_date", "id_currency"], "left")
              .select("dt_date", "id_currency", worth(F.col("opening"), F.col("previous_rate")).alias("opening_base"),
                      worth(F.col("opening"), F.col("base_rate")).alias("opening_now"),
                      worth(F.col("closing"), F.col("base_rate")).alias("closing_base")))
    return valued.select("dt_date", "id_currency", "opening_base",
                         (F.col("opening_now") - F.col("opening_base")).cast(WORTH).alias("revaluation"),
                         (F.col("closing_base") - F.col("opening_now")).cast(WORTH).alias("movement"), "closing_base")
