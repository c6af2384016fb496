"""Exact deduplication of whole texts that stays even when one text makes up a large share of all rows.

Texts are grouped by digest and by their full content, never by digest alone. Spark's map-side aggregation first
removes the copies inside each task. The groups of frequent digests are salted, merged per salt and then combined
from their salt winners; all other groups are complete after the first merge, so their texts move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpointed

SALTS = 64
FREQUENT_SHARE = 1e-3


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def find_copies(docs: DataFrame, digest=sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``.

    Texts are equal when identical; NULL counts as the empty text. Of equal texts the row with the largest
    ``doc_id`` stays (a NULL id is the smallest). Repeated rows, equal in id and text, count as copies of which each
    is reported as kept. Other columns are ignored, and an empty table gives an empty result. ``digest`` maps a
    text column to a key; two texts that share a key are still told apart by their content.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("digest", digest(F.col("_text")))
    every = rows.select("doc_id", "digest")
    # At most 1 / FREQUENT_SHARE digests can be frequent, so this list is small at any input size.
    total = docs.count()
    frequent = (every.groupBy("digest").count().where(F.col("count") > max(SALTS, total * FREQUENT_SHARE))
                .select("digest", F.lit(True).alias("_frequent")))
    salted = (rows.join(F.broadcast(frequent), "digest", "left")
              .withColumn("_salt", F.when(F.col("_frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)) + 1)
                          .otherwise(F.lit(0))))
    merged = (salted.groupBy("digest", "_salt", "_text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    winners = (merged.where("_salt > 0").groupBy("digest", "_text")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    complete = merged.where("_salt = 0").drop("_salt").unionByName(winners)
    groups = checkpointed(complete.drop("_text"))

    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        found = every.join(groups, "digest")
    else:
        # Different texts under one digest: these rows find their group by digest and text.
        found = (every.join(shared, "digest", "left_anti").join(groups, "digest")
                 .unionByName(rows.join(shared, "digest", "left_semi").join(complete, ["digest", "_text"])
                              .drop("_text")))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one row of each group of equal texts, with all its columns.

    Follows ``find_copies``; rows repeated with the same id and text are reduced to one.
    """
    kept = find_copies(docs).where("kept").select(F.struct("doc_id", "digest").alias("_row")).distinct()
    key = F.struct("doc_id", sha256(F.coalesce("text", F.lit(""))).alias("digest"))
    return docs.withColumn("_row", key).join(kept, "_row").dropDuplicates(["_row"]).select(docs.columns)


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, the size of its group and the text's SHA-256."""
    found = find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
