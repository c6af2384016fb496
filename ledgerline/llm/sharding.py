"""Sharding that keeps linked documents together: label propagation under capacity quotas.

Documents that share a link key (here: equal texts) are neighbours. They start in shards drawn by hash. A group's members
vote for the shard where most of them are, among the shards that have room for the whole group, and move there
together as far as the room goes; the others vote again until no group can move. Large groups are few at any input
size and are placed first, one by one; only a group that no shard can hold is divided, among as few shards as
possible. Unlinked documents fill the rest, so that row counts come out even.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.ordering import BUCKETS, hash_bucket, running_total
from ledgerline.session import checkpointed

PARTS = 16
LARGE = 1 / 16  # of a shard


def divide(size: int, votes: dict[int, int], free: list[int]) -> list[dict[str, int]]:
    """Place one group of ``size`` documents, taking its room from ``free``.

    Returns its parts as ``first`` document and ``shard``: one part where any shard can hold the group.
    """
    able = [shard for shard, room in enumerate(free) if room >= size]
    if able:
        order = [max(able, key=lambda shard: (votes.get(shard, 0), free[shard]))]
    else:
        order = sorted(range(len(free)), key=lambda shard: (-free[shard], -votes.get(shard, 0)))
    parts, first = [], 0
    for shard in order:
        if first < size and free[shard]:
            parts.append({"first": first, "shard": shard})
            first += (n := min(size - first, free[shard]))
            free[shard] -= n
    return parts


def propagate_labels(groups: DataFrame, free: list[int]) -> tuple[DataFrame, DataFrame]:
    """Move whole groups to the shards they vote for, as long as any can move.

    ``groups`` has one row per ``link`` with ``n`` documents and their ``votes`` by shard; ``free`` holds the room of each
    shard and is lowered. Returns the groups placed (``link``, ``label``) and those for which no shard has room, which are
    fewer than there are shards.
    """
    placed, turn = groups.select("link", F.lit(None).cast("int").alias("label")).limit(0), 0
    while True:
        room = F.array(*map(F.lit, free))
        # Ties go to a shard drawn anew each time, or small groups would all crowd into the same ones.
        best = F.array_max(F.transform(room, lambda r, shard: F.when(r >= F.col("n"), F.struct(
            F.coalesce(F.try_element_at("votes", shard), F.lit(0)).alias("votes"),
            F.xxhash64("link", shard, F.lit(turn)).alias("draw"), shard.alias("shard")))))
        asked = checkpointed(groups.withColumn("_wanted", best["shard"]))
        ranked = running_total(asked, ["_wanted"], hash_bucket("link", F.lit(turn)), ["link"], F.col("n"), "_before")
        enters = F.col("_before") + F.col("n") <= F.get(room, F.col("_wanted"))
        ranked = checkpointed(ranked.withColumn("label", F.when(enters, F.col("_wanted"))))
        entered = {r["label"]: r["n"] for r in ranked.groupBy("label").agg(F.sum("n").alias("n")).collect()}
        placed = placed.unionByName(ranked.where("label IS NOT NULL").select("link", "label"))
        groups = ranked.where("label IS NULL").select("link", "n", "votes")
        waiting = entered.pop(None, 0)
        for shard, n in entered.items():
            free[shard] -= n
        if not waiting or not entered:
            return placed, groups
        turn += 1


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards of equal row counts.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; NULL has none), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, gapless from 0. Row counts of shards are at most one apart. Rows with
    equal texts are linked; NULL equals the empty text. Repeated rows and NULL ids are placed like any others, other
    columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("link"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(shards)).cast("int").alias("start")))
    total = rows.count()
    groups = checkpointed(
        rows.groupBy("link", "start").agg(F.count("*").alias("n")).groupBy("link")
        .agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("start", "n"))).alias("votes")).where("n > 1"))
    # Unlinked documents yield their place to linked ones, so these may fill a shard.
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    large = F.col("n") > LARGE * total / shards
    single = [(g, divide(g["n"], g["votes"], free))
              for g in sorted(groups.where(large).collect(), key=lambda g: (-g["n"], g["link"]))]
    labels, left = propagate_labels(groups.where(~large), free)
    single += [(g, divide(g["n"], g["votes"], free)) for g in sorted(left.collect(), key=lambda g: (-g["n"], g["link"]))]
    listed = json.dumps([{"link": g["link"].hex(), "parts": parts} for g, parts in single])
    parts = (docs.sparkSession.range(1)
             .select(F.inline(F.from_json(F.lit(listed), "array<struct<link:string,parts:array<struct<first:long,shard:int>>>>")))
             .select(F.unhex("link").alias("link"), F.col("parts").alias("_parts")))
    ranked = running_total(rows.join(F.broadcast(parts), "link"), ["link"], hash_bucket("doc_id"), ["doc_id"], F.lit(1), "_rank")
    part = F.element_at(F.filter("_parts", lambda p: p["first"] <= F.col("_rank")), -1)
    others = rows.join(F.broadcast(parts), "link", "left_anti").join(labels, "link", "left")
    placed = checkpointed(ranked.withColumn("label", part["shard"]).drop("_parts", "_rank").unionByName(others)
                          .withColumn("_alone", F.col("label").isNull().cast("int"))
                          .withColumn("_label", F.coalesce("label", "start")).drop("label"))
    return _even_out(placed, total, shards)


def _even_out(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Give each shard its exact row count: rows beyond it fill the gaps of other shards, unlinked rows first."""
    # Groups stay close together in this order, yet a large one is spread over PARTS buckets.
    bucket = (F.col("_alone") * BUCKETS + F.pmod(F.xxhash64("link"), F.lit(BUCKETS // PARTS)) * PARTS
              + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).cast("int")
    ranked = running_total(placed, ["_label"], bucket, ["link", "doc_id"], F.lit(1), "_rank")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # over one row per shard
    quota = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    loads = (placed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
             .join(placed.groupBy(F.col("_label").alias("shard")).agg(F.count("*").alias("load")), "shard", "left")
             .na.fill(0).withColumn("quota", quota)
             .withColumn("over", F.greatest(F.col("load") - F.col("quota"), F.lit(0)))
             .withColumn("free", F.greatest(F.col("quota") - F.col("load"), F.lit(0)))
             .withColumn("over_before", F.coalesce(F.sum("over").over(before), F.lit(0)))
             .withColumn("free_before", F.coalesce(F.sum("free").over(before), F.lit(0))))
    loads = checkpointed(loads)
    # Every row of this small table also lists the shards with gaps.
    gaps = F.array_sort(F.collect_list(F.when(F.col("free") > 0, F.struct("free_before", "free", "shard", "load")))
                        .over(Window.partitionBy(F.lit(0))))
    own = loads.select(F.col("shard").alias("_label"), "quota", "over_before", gaps.alias("_gaps"))
    spare = F.col("over_before") + F.col("_rank") - F.col("quota")  # its number among all rows beyond a quota
    gap = F.element_at(F.filter("_gaps", lambda g: g["free_before"] <= F.col("_spare")), -1)
    stays = F.col("_rank") < F.col("quota")
    return (ranked.join(F.broadcast(own), "_label")
            .withColumn("_spare", spare)
            .withColumn("_gap", F.when(~stays, gap))
            .select("doc_id", "size", "text_crc32",
                    F.when(stays, F.col("_label")).otherwise(F.col("_gap.shard")).alias("shard"),
                    F.when(stays, F.col("_rank"))
                    .otherwise(F.col("_gap.load") + F.col("_spare") - F.col("_gap.free_before")).cast("long")
                    .alias("slot")))


def run_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, copies of one text together where a shard can hold them."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
