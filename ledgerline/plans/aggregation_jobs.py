"""Jobs that compute daily sums and store them in a day-partitioned table.

The stored table is a Parquet folder partitioned by ``dt_date`` holding
(id_country, id_type_oper, amount_aggregate). Jobs replace whole day partitions
through Spark's partition overwrite, so other days' files are never touched and
a repeated run leaves the table as it was.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.timecols import as_date
from ledgerline.operators import aggregates as agg
from ledgerline.session import checkpointed, fresh_path
from ledgerline.sources import Ledger

def table_schema(by_currency: bool = False) -> T.StructType:
    """Schema of a stored daily-sums table; per-currency tables carry the user's currency too."""
    fields = [f for f in schemas.AGGREGATES.fields if f.name != "dt_date"]
    if by_currency:
        fields.insert(2, T.StructField("id_currency", T.IntegerType(), True))
    return T.StructType(fields)


def _day_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c != "dt_date"]


def read_aggregates_table(spark: SparkSession, path: str, by_currency: bool = False) -> DataFrame:
    schema = table_schema(by_currency)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("dt_date", T.DateType(), True)]))
    columns = ["id_country", "dt_date", "id_type_oper", *(["id_currency"] if by_currency else []),
               "amount_aggregate"]
    return stored.parquet(path).select(*columns)


def create_aggregates_table(rows: DataFrame, path: str) -> None:
    """Store daily sums as a new table, one folder per day."""
    (rows.select(*_day_columns(rows), "dt_date").repartition("dt_date")
     .write.mode("errorifexists").partitionBy("dt_date").parquet(path))


def replace_days(rows: DataFrame, path: str, days) -> None:
    """Make each of ``days`` hold exactly its rows of ``rows``; other days stay untouched.

    Days present in ``rows`` are rewritten by dynamic partition overwrite in one
    write; days of ``days`` absent from ``rows`` are overwritten with an empty
    file, so they end with no rows. Only the list of written days reaches the
    driver.
    """
    spark = rows.sparkSession
    columns = _day_columns(rows)
    staged = checkpointed(rows.select(*columns, "dt_date"))
    (staged.repartition("dt_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt_date").parquet(path))
    written = {r["dt_date"] for r in staged.select("dt_date").distinct().collect()}
    empty = spark.createDataFrame([], staged.select(*columns).schema).coalesce(1)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda day: empty.write.mode("overwrite").parquet(f"{path}/dt_date={day.isoformat()}"),
                      sorted(set(days) - written)))


def consolidate_day(ops: DataFrame, users: DataFrame, table: str, as_of, by_currency: bool = False) -> None:
    """The nightly job: store the day before ``as_of`` in place of that day's sums.

    With ``by_currency`` the table keeps one sum per user currency as well, which
    lets the merged range report convert stored sums instead of reading raw rows.
    """
    day = as_date(as_of) - _dt.timedelta(days=1)
    replace_days(agg.daily_aggregates_span(ops, users, day, day, by_currency), table, [day])


def backfill_aggregates(ops: DataFrame, users: DataFrame, table: str, from_day, to_day,
                        by_currency: bool = False) -> None:
    """Recompute every day of a span and store each in place of that day's sums."""
    first, last = as_date(from_day), as_date(to_day)
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replace_days(agg.daily_aggregates_span(ops, users, first, last, by_currency), table, days)


def upsert_into_table(ops: DataFrame, users: DataFrame, table: str, from_day, to_day) -> None:
    """Upsert fresh sums of a span into the stored table; only touched days are rewritten."""
    spark = ops.sparkSession
    fresh = checkpointed(agg.daily_aggregates_span(ops, users, from_day, to_day))
    touched = fresh.select("dt_date").distinct()
    existing = read_aggregates_table(spark, table).join(touched, "dt_date", "left_semi")
    merged = agg.upsert_aggregates(existing, fresh)
    replace_days(merged, table, [])


def _stored_copy(spark: SparkSession, t: Ledger, name: str) -> str:
    path = fresh_path(spark, name)
    create_aggregates_table(t.operations_aggregates.drop("id_aggr_oper"), path)
    return path


def run_daily_aggregates(spark: SparkSession, data_dir: str, day="2026-03-14") -> DataFrame:
    t = Ledger(spark, data_dir)
    return agg.daily_aggregates(t.user_operations, t.users, day)


def run_daily_aggregates_span(spark: SparkSession, data_dir: str, from_day="2026-02-20",
                              to_day="2026-03-31") -> DataFrame:
    t = Ledger(spark, data_dir)
    return agg.daily_aggregates_span(t.user_operations, t.users, from_day, to_day)


def run_daily_aggregates_by_currency(spark: SparkSession, data_dir: str, from_day="2026-03-01",
                                     to_day="2026-03-28") -> DataFrame:
    t = Ledger(spark, data_dir)
    return agg.daily_aggregates_span(t.user_operations, t.users, from_day, to_day, by_currency=True)


def run_upsert_aggregates(spark: SparkSession, data_dir: str, from_day="2026-03-12",
                          to_day="2026-03-14") -> DataFrame:
    t = Ledger(spark, data_dir)
    table = _stored_copy(spark, t, "upsert_aggregates")
    upsert_into_table(t.user_operations, t.users, table, from_day, to_day)
    return read_aggregates_table(spark, table)


def run_consolidate_day(spark: SparkSession, data_dir: str, as_of="2026-03-14") -> DataFrame:
    t = Ledger(spark, data_dir)
    table = _stored_copy(spark, t, "consolidate_day")
    consolidate_day(t.user_operations, t.users, table, as_of)
    return read_aggregates_table(spark, table)


def run_backfill_aggregates(spark: SparkSession, data_dir: str, from_day="2026-03-01",
                            to_day="2026-03-28") -> DataFrame:
    t = Ledger(spark, data_dir)
    table = _stored_copy(spark, t, "backfill_aggregates")
    backfill_aggregates(t.user_operations, t.users, table, from_day, to_day)
    return read_aggregates_table(spark, table)


def run_aggregate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.aggregate_duplicates(Ledger(spark, data_dir).operations_aggregates)


def run_aggregate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return agg.aggregate_drift(t.operations_aggregates, t.user_operations, t.users)


def run_missing_aggregate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Ledger(spark, data_dir)
    return agg.missing_aggregate_days(t.user_operations, t.operations_aggregates)
