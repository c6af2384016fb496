"""Declared schemas of the ledger tables.

Tables are always read with these schemas, never inferred. Money is decimal:
amounts and balances DECIMAL(19,2), rates DECIMAL(15,5), commission percents
DECIMAL(5,2) and stored daily sums DECIMAL(38,2). Times are UTC wall-clock
TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)
RATE = T.DecimalType(15, 5)
PERCENT = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


COUNTRIES = _schema(("id_country", T.IntegerType()), ("name_country", T.StringType()))

CURRENCIES = _schema(("id_currency", T.IntegerType()), ("name_currency", T.StringType()),
                     ("base_rate", RATE))

TYPE_OPERS = _schema(("id_type_oper", T.IntegerType()), ("name_oper", T.StringType()),
                     ("commission", PERCENT), ("direction", T.ByteType()))

USERS = _schema(("id_user", T.LongType()), ("user_balance", MONEY),
                ("id_currency", T.IntegerType()), ("id_country", T.IntegerType()))

REQUESTS = _schema(("request_id", T.LongType()), ("dt", T.TimestampNTZType()),
                   ("received_at", T.TimestampNTZType()), ("id_user", T.LongType()),
                   ("amount_oper", MONEY), ("id_type_oper", T.IntegerType()))

USER_OPERATIONS = _schema(("id_operation", T.LongType()), ("dt", T.TimestampNTZType()),
                          ("id_user", T.LongType()), ("id_type_oper", T.IntegerType()),
                          ("direction", T.ByteType()), ("amount_oper", MONEY))

LOG_USERS = _schema(("dt", T.TimestampNTZType()), ("idUser", T.LongType()),
                    ("idAction", T.LongType()), ("Params", T.StringType()))

OPERATIONS_AGGREGATES = _schema(("id_aggr_oper", T.LongType()), ("id_country", T.IntegerType()),
                                ("dt_date", T.DateType()), ("id_type_oper", T.IntegerType()),
                                ("amount_aggregate", SUM_MONEY))

OPERATIONS_AGGREGATES_BY_CURRENCY = _schema(
    ("id_aggr_cur", T.LongType()), ("id_country", T.IntegerType()), ("dt_date", T.DateType()),
    ("id_type_oper", T.IntegerType()), ("id_currency", T.IntegerType()), ("amount_aggregate", SUM_MONEY))

# The stored aggregates keyed by their natural key; the surrogate id is dropped.
AGGREGATES = _schema(("id_country", T.IntegerType()), ("dt_date", T.DateType()),
                     ("id_type_oper", T.IntegerType()), ("amount_aggregate", SUM_MONEY))

# Exchange rates kept for each day.
DAILY_RATES = _schema(("dt_date", T.DateType()), ("id_currency", T.IntegerType()), ("base_rate", RATE))

# The day-partitioned audit log after migration.
PARTITIONED_LOG = _schema(("dt", T.TimestampNTZType()), ("idUser", T.LongType()),
                          ("idAction", T.LongType()), ("Params", T.StringType()),
                          ("dt_date", T.DateType()))

# One row per decided request.
OUTCOMES = _schema(("request_id", T.LongType()), ("dt", T.TimestampNTZType()),
                   ("id_user", T.LongType()), ("amount_oper", MONEY),
                   ("id_type_oper", T.IntegerType()), ("direction", T.ByteType()),
                   ("action_id", T.LongType()), ("exec_state", T.StringType()),
                   ("error", T.StringType()), ("balance_before", MONEY),
                   ("balance_after", MONEY), ("logged", T.BooleanType()))

TABLES: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "currencies": CURRENCIES,
    "type_opers": TYPE_OPERS,
    "users": USERS,
    "requests": REQUESTS,
    "user_operations": USER_OPERATIONS,
    "log_users": LOG_USERS,
    "operations_aggregates": OPERATIONS_AGGREGATES,
    "operations_aggregates_by_currency": OPERATIONS_AGGREGATES_BY_CURRENCY,
}
