"""Which files the tables of a ledger folder consist of at present, for every session that reads the folder.

A record names each table's files. Changing tables means writing new files beside the old ones and then publishing the next
record, which takes effect in one step: a reader sees all changes of a record or none, and a job that stops before
publishing has changed nothing. Records are numbered JSON files in ``_published`` and are never altered. Of two jobs that
build on the same record only the first can publish; the other fails and can run again.

A table's entry holds ``paths``, or ``days`` with one folder per day. Optional are ``by_day`` (there are day partitions below
the paths), ``base`` (the folder above several such paths), ``from_day``, before which the rows have expired, and ``buckets``
with ``bucketed_by`` for a table in buckets. ``added`` lists files with rows that came later to such a table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.files import file_names, read_text, write_new

_DAY = T.StructField("dt_date", T.DateType(), True)


class PublishedMeanwhile(RuntimeError):
    """Another job published a record since this one read the tables."""


@dataclass(frozen=True)
class Record:
    """One version of a folder's tables; ``notes`` is for the jobs that keep them."""

    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def latest(spark: SparkSession, folder: str) -> Record:
    """The record in force; a folder without one has its tables under their own names."""
    names = file_names(spark, f"{folder}/_published/*.json")
    if not names:
        return Record()
    stored = json.loads(read_text(spark, f"{folder}/_published/{names[-1]}"))
    return Record(int(names[-1].removesuffix(".json")), stored["tables"], stored["notes"])


def publish(spark: SparkSession, folder: str, before: Record, tables: dict[str, dict], notes: dict | None = None) -> Record:
    """Put ``tables`` and ``notes`` in place of those in ``before``, the record they were made from, and keep all others."""
    record = Record(before.version + 1, before.tables | tables, before.notes | (notes or {}))
    text = json.dumps({"tables": record.tables, "notes": record.notes}, sort_keys=True)
    if not write_new(spark, f"{folder}/_published/{record.version:012d}.json", text, f"{folder}/_published/{uuid.uuid4().hex}.part"):
        raise PublishedMeanwhile(f"{folder}: record {record.version} exists already")
    return record


def adopt(spark: SparkSession, folder: str, tables: dict[str, str]) -> Record:
    """Begin a ledger folder whose tables lie elsewhere and stay there."""
    return publish(spark, folder, latest(spark, folder), {name: {"paths": [path]} for name, path in tables.items()})


def bucketed_name(path: str) -> str:
    """The name under which a session's catalog knows the table in buckets at ``path``."""
    return f"ledger_{sha256(path.encode()).hexdigest()[:24]}"


def _bucketed(spark: SparkSession, entry: dict, schema: T.StructType) -> DataFrame:
    """A table in buckets, which Spark only recognises through the catalog; the catalog entry is made where it is missing."""
    path, key = entry["paths"][0], entry["bucketed_by"]
    name = bucketed_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key})"
                  f" INTO {int(entry['buckets'])} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def with_rows(entry: dict, path: str) -> dict:
    """The entry of a table after the rows at ``path`` were added; its layout and expired days stay as they are."""
    if entry.keys() == {"paths"}:
        return {"paths": [*entry["paths"], path]}
    return entry | {"added": [*entry.get("added", []), path]}


def write_days(rows: DataFrame, path: str) -> dict[str, str]:
    """Write rows with a folder per ``dt_date``; return the folder of each day that has any."""
    rows.withColumn("day", F.col("dt_date")).repartition("day").write.partitionBy("day").parquet(path)
    return {name.removeprefix("day="): f"{path}/{name}" for name in file_names(rows.sparkSession, f"{path}/day=*")}


def read_entry(spark: SparkSession, entry: dict, schema: T.StructType) -> DataFrame:
    """The rows of a published table."""
    if entry.get("added"):
        later = spark.read.schema(schema).parquet(*entry["added"])
        if entry.get("from_day"):
            later = later.where(F.col("dt") >= F.lit(entry["from_day"]).cast("timestamp_ntz"))
        return read_entry(spark, entry | {"added": []}, schema).unionByName(later)
    if entry.get("buckets"):
        return _bucketed(spark, entry, schema)
    days = entry.get("days")
    paths = list(days.values()) if days is not None else entry["paths"]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = schema
    if entry.get("by_day") and "dt_date" not in schema.fieldNames():
        stored = T.StructType([*schema.fields, _DAY])
    reader = spark.read.schema(stored)
    if entry.get("base"):
        reader = reader.option("basePath", entry["base"])
    rows = reader.parquet(*paths)
    if entry.get("from_day"):
        rows = rows.where(F.col("dt_date") >= F.lit(entry["from_day"]).cast("date"))
    return rows.select(*schema.fieldNames())
