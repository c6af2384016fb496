"""Small hand-made ledgers with known results.

All rows here are made up for the tests: a few users, currencies and types
that exercise every posting rule, report tier and log partition edge.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline import schemas

BASE = dt.datetime(2024, 1, 1)


def dimensions(spark):
    countries = spark.createDataFrame([(1, "Aland"), (2, "Borea"), (3, None)], schemas.COUNTRIES)
    currencies = spark.createDataFrame(
        [(1, "RUB", D("1.00000")), (2, "USD", D("0.01250")), (3, "ZER", D("0.00000")), (4, "TRI", D("3.00000"))],
        schemas.CURRENCIES)
    types = spark.createDataFrame(
        [(1, "Top-up", D("1.00"), 1), (2, "Payout", D("2.50"), -1), (3, "Bonus", None, 1), (4, "Broken", D("0.00"), 0)],
        schemas.TYPE_OPERS)
    users = spark.createDataFrame(
        [(1, D("100.00"), 1, 1), (2, D("10.00"), 2, 1), (3, D("0.00"), 1, 2), (4, None, 1, 2),
         (5, D("50.00"), 3, 3), (6, D("0.00"), 4, 2)], schemas.USERS)
    return countries, currencies, types, users


# (request, user, amount, type) for requests stamped BASE + n seconds.
POSTING_REQUESTS = [(1, 1, "50.00", 1), (2, 1, "200.00", 2), (3, 1, "150.00", 2), (4, 1, "0.01", 2),
                    (5, 9, "5.00", 1), (6, 9, "5.00", 9), (7, 4, "5.00", 2), (8, 3, "-5.00", 1),
                    (9, 2, None, 1), (10, 2, "5.00", 4), (11, 2, "-5.00", 2), (12, None, "5.00", 1)]

# request -> (exec_state, error, before, after, logged)
POSTING_EXPECTED = {
    1: ("executed", None, "100.00", "150.00", True),
    2: ("denied", "not enough funds", "150.00", "150.00", True),
    3: ("executed", None, "150.00", "0.00", True),
    4: ("denied", "not enough funds", "0.00", "0.00", True),
    5: ("error", "invalid id_user", None, None, True),
    6: ("error", "invalid id_type_oper", None, None, True),
    7: ("error", "invalid id_user", None, None, True),
    8: ("executed", None, "0.00", "-5.00", True),
    9: ("error", None, "10.00", None, False),
    10: ("error", None, "10.00", "10.00", False),
    11: ("executed", None, "10.00", "15.00", True),
    12: ("error", "invalid id_user", None, None, False),
}


def request_rows(requests=POSTING_REQUESTS, arrival_shift=None):
    rows = []
    for n, user, amount, kind in requests:
        stamped = BASE + dt.timedelta(seconds=n)
        arrived = stamped + (arrival_shift(n) if arrival_shift else dt.timedelta(0))
        rows.append((n, stamped, arrived, user, None if amount is None else D(amount), kind))
    return rows


def requests_frame(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else request_rows(), schemas.REQUESTS)


# (id, dt, user, type, amount); direction follows the type.
JOURNAL = [(1, "2024-01-01 09:00:00", 1, 1, "10.00"), (2, "2024-01-01 12:00:00", 1, 1, "100.00"),
           (3, "2024-01-01 18:00:00", 2, 1, "2.00"), (4, "2024-01-02 10:00:00", 1, 2, "40.00"),
           (5, "2024-01-02 11:00:00", 2, 2, "1.00"), (6, "2024-01-03 00:00:00", 3, 1, "200.00"),
           (7, "2024-01-03 12:00:00", 3, 3, "30.00"), (8, "2024-01-03 12:00:01", 3, 2, "5.00")]
DIRECTION = {1: 1, 2: -1, 3: 1, 4: 0}


def journal_frame(spark, extra=()):
    rows = [(i, dt.datetime.fromisoformat(t), u, k, DIRECTION[k], D(a)) for i, t, u, k, a in [*JOURNAL, *extra]]
    return spark.createDataFrame(rows, schemas.USER_OPERATIONS)


LOG = [("2024-01-01 10:00:00", 1, 1, '{"n":1}'), ("2024-01-01 10:00:00", 1, 1, '{"n":2}'),
       ("2024-01-01 10:00:00", 1, 2, '{"n":3}'), ("2024-01-02 23:59:59", 2, 1, None),
       ("2024-01-04 00:00:00", 2, 0, '{"n":5}')]


def log_frame(spark, rows=LOG):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), u, a, p) for t, u, a, p in rows], schemas.LOG_USERS)


def store_ledger(spark, folder, **tables):
    """Write a small data folder; tables that are not given hold the rows above or none."""
    rows = dict(zip(("countries", "currencies", "type_opers", "users"), dimensions(spark)))
    rows |= {"user_operations": journal_frame(spark), "log_users": log_frame(spark)} | tables
    for name, schema in schemas.TABLES.items():
        rows.get(name, spark.createDataFrame([], schema)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
