"""Value journal operations in the base currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money

VALUED_COLUMNS = ["id_operation", "dt", "id_user", "id_type_oper", "id_currency", "id_country",
                  "amount_oper", "base_rate", "commission_pct", "net", "commission", "gross"]


def add_values(df: DataFrame, amount: str, fx: str) -> DataFrame:
    """Add net, commission and gross to rows carrying an amount, base_rate and commission_pct."""
    if fx not in ("divide", "multiply", "none"):
        raise ValueError(f"fx must be 'divide', 'multiply' or 'none', not {fx!r}")
    if fx == "divide":
        net = money.net_divide(F.col(amount), F.col("base_rate"))
    elif fx == "multiply":
        net = money.net_multiply(F.col(amount), F.col("base_rate"))
    else:
        net = F.col(amount).try_cast(money.NET_MULTIPLY)
    return (df.withColumn("net", net)
            .withColumn("commission", money.commission(F.col("net"), F.col("commission_pct")))
            .withColumn("gross", money.gross(F.col("net"), F.col("commission"))))


def value_operations(ops: DataFrame, users: DataFrame, currencies: DataFrame, type_opers: DataFrame,
                     fx: str = "divide", type_columns: Sequence[str] = (),
                     extra_columns: Sequence[str] = ()) -> DataFrame:
    """Each journal row with its net, commission and gross value in the base currency.

    Journal rows are inner-joined to their user, the user's currency and their
    operation type; rows missing any of them are dropped. The currency and
    country are the user's current ones. ``fx`` picks the conversion: ``divide``
    by the rate (rounded half-up to 6 decimals) or ``multiply`` by it (exact at
    7). Direction is never applied: the values are turnover, not flow.
    ``type_columns`` keeps further columns of the operation type, such as its
    name, and ``extra_columns`` further columns of the journal rows.
    """
    joined = (ops.select("id_operation", "dt", "id_user", "id_type_oper", "amount_oper", *extra_columns)
              .join(users.select("id_user", "id_currency", "id_country"), "id_user")
              .join(currencies.select("id_currency", "base_rate"), "id_currency")
              .join(type_opers.select("id_type_oper", F.col("commission").alias("commission_pct"),
                                      *type_columns), "id_type_oper"))
    return add_values(joined, "amount_oper", fx).select(*VALUED_COLUMNS, *type_columns, *extra_columns)
