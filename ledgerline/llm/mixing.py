"""Mix sources to target weights: exact block quotas, split among output shards by a random tree.

Each source's documents are laid in a random order on a tape measured in words, which repeats when a target
exceeds the source. The mix takes the tape up to the target, passing over documents too long for the words still
missing, and is cut into blocks. All blocks go down a binary tree:
at each node a random half goes left and the rest right, so every output shard gets the same number of blocks and
its share of each source follows the multivariate hypergeometric distribution. Each shard is then shuffled on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.joins import provably_small
from ledgerline.llm.ordering import BUCKETS, hash_bucket, running_total
from ledgerline.session import checkpointed

WORDS = r"[^\x20\x09-\x0D]+"
BLOCKS_PER_SHARD = 64
LEAST_SLICES = 8
WORDS_PER_SLICE = 10_000_000


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Target words per source: ``sizes`` (``source``, ``source_size``) plus ``target``.

    Sources by code point, NULL last, weigh 1, 2, 3, repeating, and share the words of all sources. A target stops at
    ``max_repeats`` times its source's size; the excess goes to the others by weight until none is above.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))  # these windows run over one row per source
    weighed = sizes.select("source", "source_size", ((F.row_number().over(named) - 1) % 3 + 1).alias("weight"))
    weighed = weighed.withColumn("most", F.lit(max_repeats) * F.col("source_size"))
    # A source is capped when the level that the uncapped ones reach per unit of weight would take it above its cap.
    fill = F.col("most") / F.col("weight")
    below = Window.orderBy(fill).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.partitionBy()
    total = F.sum("source_size").over(everywhere)
    same = Window.partitionBy("_fill")
    graded = (weighed.withColumn("_fill", fill).withColumn("_total", total)
              .withColumn("_caps", F.sum("most").over(below) - F.sum("most").over(same))
              .withColumn("_weights", F.sum("weight").over(everywhere) - F.sum("weight").over(below)
                          + F.sum("weight").over(same)))
    capped = F.col("_fill") * F.col("_weights") <= F.col("_total") - F.col("_caps")
    graded = graded.withColumn("_capped", capped)
    left = (F.col("_total") - F.sum(F.when(F.col("_capped"), F.col("most")).otherwise(0)).over(everywhere))
    open_weight = F.sum(F.when(~F.col("_capped"), F.col("weight")).otherwise(0)).over(everywhere)
    return graded.select("source", "source_size",
                         F.when(F.col("_capped"), F.col("most").cast("double"))
                         .otherwise(left * F.col("weight") / open_weight).alias("target"))


def split_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` blocks to ``shards`` shards (a power of two); returns source key, block, shard.

    One level of the tree at a time: the blocks of a node are ordered at random and the first half goes left.
    """
    blocks = quotas.where("blocks > 0").select("_source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.withColumn("shard", F.lit(0))
    level = 1
    while level < shards:
        order = F.xxhash64("_source", "block", F.lit(seed), F.lit(level))
        ranked = running_total(blocks.withColumn("_draw", order), ["shard"], hash_bucket("_draw"), ["_draw"],
                               F.lit(1), "_rank")
        size = blocks.groupBy("shard").agg(F.count("*").alias("_size"))
        blocks = checkpointed(ranked.join(size, "shard").select(
            "_source", "block", (F.col("shard") * 2 + (F.col("_rank") * 2 >= F.col("_size")).cast("int")).alias("shard")))
        level *= 2
    return blocks


def mix_sources(docs: DataFrame, shards: int = 16, seed: int = 17, max_repeats: int = 3) -> DataFrame:
    """Plan a mix of all rows of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns per row ``doc_id``, ``text_key`` (a hash of the text), ``source``, ``size`` in words, ``source_size``,
    ``target`` and ``draws``, an array with one (shard, place) per time the mix takes the document; an empty array means
    that it is left out. Only whole documents are taken, none more than ``max_repeats`` times. Rows without words are
    never taken. NULL text counts as empty and a NULL source is a source of its own; repeated rows are separate rows. The
    result depends on rows and ``seed`` only, not on partitions.
    """
    rows = checkpointed(docs.select(
        "doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS)).cast("long").alias("size")))
    targets = checkpointed(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats)
                           .withColumn("_source", F.xxhash64("source", F.col("source").isNull())))
    keyed = (rows.withColumn("_source", F.xxhash64("source", F.col("source").isNull()))
             .withColumn("_draw", F.xxhash64("doc_id", "text_key", F.lit(seed))))
    laid = running_total(keyed, ["_source"], hash_bucket("_draw"), ["_draw", "doc_id"], F.col("size"), "_at")
    facts = targets.select("_source", "source_size", "target")
    # Whole turns of the tape, and once more every document that ends before the target.
    turns = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    again = (F.col("_at") + F.col("size") <= F.col("target") - turns * F.col("source_size")) & (F.col("size") > 0)
    times = F.when(F.col("size") > 0, turns + again.cast("int")).otherwise(0).cast("int")
    spots = F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1), lambda turn: F.col("_at") + turn * F.col("source_size")))
    taken = checkpointed(laid.join(facts, "_source").withColumn("spots", F.coalesce(spots, F.array().cast("array<long>"))))
    return _place(checkpointed(_take_closest(_take_fitting(taken, max_repeats), max_repeats)), targets, shards, seed, max_repeats)


def _with_taken(taken: DataFrame) -> DataFrame:
    """Add ``_taken``, the words that the mix has of the row's source; ``spots`` lists where each copy starts among them."""
    words = taken.groupBy("_source").agg(F.sum(F.col("size") * F.size("spots")).alias("_taken"))
    return taken.join(F.broadcast(words), "_source")


def _take_fitting(taken: DataFrame, max_repeats: int) -> DataFrame:
    """Go on along each source's tape with the documents that fit below the target, until none fits.

    Documents taken less often come first. Each pass ends at a document longer than what is still missing then, so the next
    one leaves it out.
    """
    while True:
        free = _with_taken(taken).withColumn("_fits", (F.size("spots") < max_repeats) & (F.col("size") > 0)
                                             & (F.col("_taken") + F.col("size") <= F.col("target")))
        if free.where("_fits").isEmpty():
            return taken
        laid = running_total(free, ["_source"], F.size("spots") * BUCKETS + hash_bucket("_draw"), ["_draw", "_at"],
                             F.when(F.col("_fits"), F.col("size")).otherwise(0), "_more")
        spot = F.col("_taken") + F.col("_more")
        more = F.when(F.col("_fits") & (spot + F.col("size") <= F.col("target")), F.array(spot))
        taken = checkpointed(laid.withColumn("spots", F.coalesce(F.concat("spots", more), "spots"))
                             .drop("_taken", "_fits", "_more"))


def _take_closest(taken: DataFrame, max_repeats: int) -> DataFrame:
    """Per source, take once more the one document that brings the words taken closest to the target, if any does."""
    counted = _with_taken(taken)
    gap = F.col("target") - F.col("_taken")
    miss = F.abs(gap - F.col("size"))
    best = (counted.where((F.size("spots") < max_repeats) & (F.col("size") > 0) & (miss < F.abs(gap))).groupBy("_source")
            .agg(F.min(F.struct(miss.alias("miss"), "_draw", "_at")).alias("_best")))
    chosen = (F.col("_draw") == F.col("_best._draw")) & (F.col("_at") == F.col("_best._at")) & (F.col("size") > 0)
    more = F.when(chosen, F.array("_taken"))
    return (counted.join(F.broadcast(best), "_source", "left")
            .withColumn("spots", F.coalesce(F.concat("spots", more), "spots")).drop("_best", "_taken"))


def _place(taken: DataFrame, targets: DataFrame, shards: int, seed: int, max_repeats: int) -> DataFrame:
    """Add ``draws``: for each time a document is taken, the shard of its block and its place there."""
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    width = max(1.0, total / (shards * BLOCKS_PER_SHARD))
    blocks = F.greatest(F.round(F.col("target") / width), F.lit(1)).cast("int")
    quotas = targets.select("_source", F.when(F.col("target") > 0, blocks).otherwise(0).alias("blocks"))
    dealt = split_blocks(quotas, shards, seed)
    if provably_small([dealt], 1_000_000)[0]:
        dealt = F.broadcast(dealt)
    placed, draws = taken, []
    for turn in range(max_repeats):
        at = F.floor(F.get("spots", F.lit(turn)) / width).cast("int")
        block = F.when(F.size("spots") > turn, F.least(at, blocks - 1))
        placed = (placed.withColumn("_block", block)
                  .join(dealt.select("_source", F.col("block").alias("_block"), F.col("shard").alias(f"_shard{turn}")),
                        ["_source", "_block"], "left").drop("_block"))
        draws.append(F.when(F.size("spots") > turn, F.struct(
            F.col(f"_shard{turn}").alias("shard"), F.xxhash64("_draw", "_at", F.lit(turn), F.lit(seed)).alias("place"))))
    return placed.select("doc_id", "text_key", "source", "size", "source_size", "target",
                         F.filter(F.array(*draws), lambda d: d.isNotNull()).alias("draws"))


def take_mix(docs: DataFrame, shards: int = 16, seed: int = 17, max_repeats: int = 3) -> DataFrame:
    """The mixed rows themselves: ``docs`` with each document as often as the mix takes it, in its output shard.

    Keeps the columns of ``docs``. Each shard is dealt at random into slices of about WORDS_PER_SLICE words, which are shuffled
    on their own. Rows with equal ids and texts are drawn as often as all of them together.
    """
    plan = mix_sources(docs, shards, seed, max_repeats)
    draws = plan.select(F.struct("doc_id", "text_key").alias("_row"), F.explode("draws").alias("_draw"))
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    once = docs.withColumn("_row", key)
    words = F.sum(F.col("size") * F.size("draws"))
    most, total = (plan.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"), words.alias("words"))
                   .agg(F.max("rows"), F.sum("words")).first())
    if (most or 0) > 1:
        once = once.dropDuplicates(["_row"])
    slices = max(LEAST_SLICES, (total or 0) // (shards * WORDS_PER_SLICE) + 1)
    return (once.join(draws, "_row").repartition(F.col("_draw.shard"), F.pmod("_draw.place", F.lit(slices)))
            .sortWithinPartitions("_draw.shard", "_draw.place")
            .select(docs.columns))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that the mix takes of it when sources weigh 1, 2, 3 in turn, with its source's target.

    ``shards`` and ``places`` say where its copies stand in the output, comma-joined and empty for a document left out.
    """
    plan = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("draws")).cast("long").alias("taken"),
                       F.array_join("draws.shard", ",").alias("shards"), F.array_join("draws.place", ",").alias("places"))
