"""Multiset comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter
from decimal import Decimal

LEDGER_TABLES = ["countries", "currencies", "type_opers", "users", "requests", "user_operations",
                 "log_users", "operations_aggregates", "operations_aggregates_by_currency"]


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, int):
        return ("num", str(Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isinf(value) or math.isnan(value):
            return ("float", str(value))
        return ("float", float(f"{value:.9g}"))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in LEDGER_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def diff(spark_rows, reference_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(reference_rows)
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    if not only_spark and not only_ref:
        return ""
    return (f"{sum(a.values())} Spark rows vs {sum(b.values())} reference rows; "
            f"only in Spark: {only_spark}; only in reference: {only_ref}")
