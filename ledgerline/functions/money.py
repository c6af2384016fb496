"""Decimal valuation of operations in the base currency.

Two conventions exist. ``divide`` (the country and user reports) takes
net = amount / base_rate, rounded half-up to 6 decimals, NULL for a NULL or
zero rate. ``multiply`` (the tiered report) takes net = amount * base_rate,
exact at 7 decimals. In both, commission = net * percent / 100, exact, and
gross = net + commission. A NULL percent makes commission and gross NULL.

Result types: divide gives net DECIMAL(28,6), commission DECIMAL(37,10) and
gross DECIMAL(38,10); multiply gives DECIMAL(28,7), (37,11) and (38,11).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NET_DIVIDE = T.DecimalType(28, 6)
NET_MULTIPLY = T.DecimalType(28, 7)


# Spark rounds a quotient to 16 decimals first. From this rate on that may turn just under half a millionth into half of one.
_LARGE_RATE = 100_000


def net_divide(amount: Column, rate: Column) -> Column:
    """amount / rate rounded half-up to 6 decimals, exactly for every rate; NULL for a NULL or zero rate."""
    rounded = F.round(F.try_divide(amount, rate), 6).try_cast(NET_DIVIDE)
    # The rounded quotient is at most one millionth too far from zero, which shows in the exact product with the rate.
    size, unit = F.abs(rounded).try_cast("decimal(20,6)"), F.lit(Decimal("0.0000005"))
    too_far = (size - unit) * F.abs(rate) > F.abs(amount)
    corrected = (F.signum(rounded).cast("decimal(1,0)") * (size - F.lit(Decimal("0.000001")))).try_cast(NET_DIVIDE)
    return F.when((F.abs(rate) >= _LARGE_RATE) & too_far, corrected).otherwise(rounded)


def net_multiply(amount: Column, rate: Column) -> Column:
    """amount * rate, exact at 7 decimals; NULL for a NULL rate."""
    return (amount * rate).try_cast(NET_MULTIPLY)


def commission(net: Column, percent: Column) -> Column:
    """net * percent / 100, exact (scale of net plus 4)."""
    return net * percent * F.lit(Decimal("0.01"))


def gross(net: Column, commission_value: Column) -> Column:
    return net + commission_value
