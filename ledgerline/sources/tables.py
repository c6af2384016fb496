"""Read ledger tables from Parquet with their declared schemas.

``read_table`` checks the file's own column names and types against the declared
schema before reading, so a file whose columns or types differ fails the job
instead of being silently coerced. Only the footer is consulted for the check.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.joins import provably_small
from ledgerline.sources.files import version_of
from ledgerline.sources.published import latest, read_entry

# What was proven of tables, by application, path and version of the files, so a replaced table is looked at again.
_PROVEN_SMALL: dict[tuple, dict[str, bool]] = {}
_CHECKED: set[tuple] = set()

# Values a row takes when its table was stored without the column: a new user's balance and an operation
# type's commission percent both start at 0.00.
COLUMN_DEFAULTS = {
    "users": {"user_balance": Decimal("0.00")},
    "type_opers": {"commission": Decimal("0.00")},
}


class SchemaMismatch(ValueError):
    """Raised when a table's stored columns or types differ from the declared ones."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored columns {_shape(found)} differ from the declared {_shape(declared)}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True,
               defaults: dict | None = None) -> DataFrame:
    """Read a Parquet table with ``schema``; with ``strict`` a different stored schema fails.

    ``defaults`` maps columns to the value a row takes when the stored table
    lacks that column altogether; a column that is present keeps its values,
    explicit NULLs included.
    """
    defaults = defaults or {}
    missing: list[T.StructField] = []
    if strict or defaults:
        found = spark.read.parquet(path).schema
        missing = [f for f in schema.fields if f.name in defaults and f.name not in found.fieldNames()]
        present = T.StructType([f for f in schema.fields if f not in missing])
        if strict:
            check_schema(found, present, path)
    else:
        present = schema
    df = spark.read.schema(present).parquet(path)
    for field in missing:
        df = df.withColumn(field.name, F.lit(defaults[field.name]).cast(field.dataType))
    return df.select(*schema.fieldNames()) if missing else df


class Ledger:
    """The ledger tables of one data folder, read lazily with declared schemas.

    The three small dimensions (countries, currencies, type_opers) are offered
    as ``*_dim`` too: broadcast when a bounded count proves them small, plain
    otherwise, so a join on them never ships an unbounded table to every task.

    Where the folder has a published record of its tables, that says which files they consist of.
    """

    DIMENSION_ROWS = 100_000

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict

    @cached_property
    def _published(self) -> dict[str, dict]:
        return latest(self.spark, self.data_dir.rstrip("/")).tables

    def _path(self, name: str) -> str:
        return self._published[name]["paths"][0] if name in self._published else table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """One table read with its declared schema; the stored schema is checked once per version of its files."""
        entry = self._published.get(name)
        if entry and (len(entry.get("paths", [])) != 1 or entry.keys() != {"paths"}):
            return read_entry(self.spark, entry, schemas.TABLES[name])
        path = self._path(name)
        key = (self.spark.sparkContext.applicationId, path, version_of(self.spark, path))
        strict = self.strict and key not in _CHECKED
        df = read_table(self.spark, path, schemas.TABLES[name], strict, COLUMN_DEFAULTS.get(name))
        if strict:
            _CHECKED.add(key)
        return df

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @cached_property
    def currencies(self) -> DataFrame:
        return self.table("currencies")

    @cached_property
    def type_opers(self) -> DataFrame:
        return self.table("type_opers")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def user_operations(self) -> DataFrame:
        return self.table("user_operations")

    @cached_property
    def log_users(self) -> DataFrame:
        return self.table("log_users")

    @cached_property
    def operations_aggregates(self) -> DataFrame:
        return self.table("operations_aggregates")

    @cached_property
    def operations_aggregates_by_currency(self) -> DataFrame:
        return self.table("operations_aggregates_by_currency")

    @cached_property
    def _small_dimensions(self) -> dict[str, bool]:
        """Which dimensions are provably small; proven once per version of their files."""
        names = ["countries", "currencies", "type_opers"]
        paths = [self._path(name) for name in names]
        key = (self.spark.sparkContext.applicationId, self.DIMENSION_ROWS,
               *[(path, version_of(self.spark, path)) for path in paths])
        if key not in _PROVEN_SMALL:
            _PROVEN_SMALL[key] = dict(zip(names, provably_small([getattr(self, n) for n in names],
                                                                self.DIMENSION_ROWS)))
        return _PROVEN_SMALL[key]

    def _dimension(self, name: str) -> DataFrame:
        df = getattr(self, name)
        return F.broadcast(df) if self._small_dimensions[name] else df

    @property
    def countries_dim(self) -> DataFrame:
        return self._dimension("countries")

    @property
    def currencies_dim(self) -> DataFrame:
        return self._dimension("currencies")

    @property
    def type_opers_dim(self) -> DataFrame:
        return self._dimension("type_opers")
