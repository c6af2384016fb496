"""Jobs that store ledger tables in a layout that spares later jobs work."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerline.sources import Ledger, published


def bucket_by_user(spark: SparkSession, folder: str, buckets: int) -> None:
    """Store users and journal of a ledger folder anew in ``buckets`` by user, so that joining them needs no shuffle.

    Both take effect together for all sessions that read the folder through ``Ledger``. The rows stay the same. A bucket
    should fit into one task: a multiple of the cluster's cores is a good number, more if buckets pass some hundred MB.
    Rows added later lie outside the buckets, and joins shuffle again until the job has run once more.
    """
    before = published.latest(spark, folder)
    t = Ledger(spark, folder)
    entries = {}
    for name in ("users", "user_operations"):
        path = f"{folder}/{name}/bucketed-{uuid.uuid4().hex}"
        entries[name] = {"paths": [path], "buckets": buckets, "bucketed_by": "id_user"}
        (t.table(name).repartition(buckets, "id_user").write.bucketBy(buckets, "id_user").sortBy("id_user")
         .option("path", path).format("parquet").saveAsTable(published.bucketed_name(path)))
    published.publish(spark, folder, before, entries)
