"""Document fingerprints from closed syncmers of words.

A run of four words is a closed syncmer when the smallest hash among its words lies at its first or last word.
Whether a run is chosen depends on nothing outside it, so an edit changes only the anchors it touches, and equal
passages give equal anchors wherever they stand. A fingerprint holds all anchors with their places. Stretches without
white space are taken by characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.joins import provably_small

SPACE = r"[\x20\x09-\x0D]+"
LONGEST_WORD = 40
ROWS_PER_RANGE = 2000


def with_word_hashes(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the hashes of the words of column ``text`` in order, those of overlong words character by character.

    This is decided word by word, so an edit doesn't change how the rest of a text is taken.
    """
    def overlong(w: Column) -> Column:
        return F.char_length(w) > LONGEST_WORD

    words = df.withColumn(name, F.split(text, SPACE))
    parts = F.flatten(F.transform(name, lambda w: F.when(overlong(w), F.split(w, "")).otherwise(F.array(w))))
    split = words.withColumn(name, F.when(F.exists(name, overlong), parts).otherwise(F.col(name)))
    return split.withColumn(name, F.transform(name, lambda w: F.hash(w)))


def _anchor(h: Column, first: Column, i: Column) -> Column:
    """Hash of the four words from the 0-based place i on when they are a closed syncmer, else NULL."""
    second, third, last = (F.get(h, i + j) for j in (1, 2, 3))
    return F.when(F.least(first, last) <= F.least(second, third), F.hash(first, second, third, last))


def _runs(h: Column) -> Column:
    """The part of an array of word hashes at which a run of four words starts."""
    return F.slice(h, F.lit(1), F.greatest(F.size(h) - 3, F.lit(0)))


def sketch(h: Column) -> Column:
    """All anchors of a text, each as one number: its hash in the upper 32 bits and twice its place in the lower ones.

    In texts of fewer than four words every word is an anchor.
    """
    def packed(value: Column, place: Column) -> Column:
        return F.shiftleft(value.cast("long"), 32) + place.cast("long") * 2

    found = F.filter(F.transform(_runs(h), lambda x, i: packed(_anchor(h, x, i), i)), lambda a: a.isNotNull())
    return F.when(F.size(h) > 3, found).otherwise(F.transform(h, packed))


def _let(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two texts that have a counterpart in the other: 0 to 1.

    Equal anchors of both texts are lined up by place; an anchor has a counterpart when the one before or after it is of the
    other text. So a passage counts wherever it stands, and of repeated ones those nearest to each other.
    """
    def meet(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        return (F.shiftright(differ, 32) == 0) & (differ.bitwiseAND(F.lit(1)) == 1)

    def share(line: Column) -> Column:
        n = F.size(line)
        pairs = F.zip_with(F.slice(line, F.lit(1), n - 1), F.slice(line, F.lit(2), n - 1), meet)
        no = F.array(F.lit(False))
        return _let(pairs, lambda p: F.size(F.filter(F.zip_with(F.concat(no, p), F.concat(p, no), lambda x, y: x | y), lambda m: m)) / n)

    lined_up = F.sort_array(F.concat(a, F.transform(b, lambda x: x + 1)))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(_let(lined_up, share))


def as_text(anchors: Column) -> Column:
    """Anchors in hexadecimal digits, separated by spaces."""
    return F.array_join(F.transform(anchors, lambda a: F.hex(a)), " ")


def _ranges(docs: DataFrame) -> Column:
    """Number of the range of ids a row falls in, from 1; rising with ``doc_id``, 0 for NULL."""
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    if low is None:
        return F.lit(0).cast("long")
    place = F.width_bucket(F.col("doc_id").cast("double"), F.lit(float(low)), F.lit(float(high) + 1.0),
                           F.lit(n // ROWS_PER_RANGE + 1))
    return F.coalesce(place, F.lit(0)).cast("long")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``sketch`` of every row; NULL text counts as empty, other columns are ignored."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_word_hashes(texts, "text", "_words").select("doc_id", "text", sketch(F.col("_words")).alias("sketch"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with ``next``: the text of the row with the next smaller ``doc_id``.

    After the smallest id comes the largest. Rows are dealt into ranges of ids, so texts move once; only the first
    row of each range is looked up by the range before it. Ids that cluster strongly make uneven ranges but no other
    result.
    """
    place = _ranges(docs)
    text = F.coalesce("text", F.lit("")).alias("text")
    inside = Window.partitionBy("_range").orderBy(F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    led = docs.select("doc_id", text, place.alias("_range")).withColumn("_next", F.lead("text").over(inside))
    around = Window.orderBy(F.desc("_range"))  # over one row per range
    first_ids = docs.select("doc_id", place.alias("_range")).groupBy("_range").agg(F.max("doc_id").alias("_id"))
    entry = first_ids.select("_range", F.coalesce(F.lead("_id").over(around), F.first("_id").over(around)).alias("_id"))
    ids = first_ids.select("_id")
    if provably_small([ids], 1_000_000)[0]:
        ids = F.broadcast(ids)
    openers = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", text)
    firsts = (openers.groupBy(F.col("doc_id").alias("_first_id"))
              .agg(F.min_by("text", F.xxhash64("text")).alias("_first")))
    entry = entry.join(firsts, F.col("_id").eqNullSafe(F.col("_first_id"))).select("_range", "_first")
    return (led.join(entry, "_range")
            .withColumn("next", F.coalesce("_next", "_first")).drop("_range", "_next", "_first"))


def run_edit_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints survive an edit: each text against itself with its last third replaced.

    The replacement is the opening of the document with the next smaller id, so ``near_edited`` should be high and
    ``near_next``, the likeness to that document, low. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    pairs = with_next(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), "text", "next",
        F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next", F.lit(1), cut)).alias("_edited"))
    for column, name in (("text", "sketch"), ("next", "_next_sketch"), ("_edited", "_edited_sketch")):
        pairs = with_word_hashes(pairs, column, "_words").withColumn(name, sketch(F.col("_words"))).drop("_words")
    return pairs.select("doc_id", "n_chars", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
                        as_text(F.col("sketch")).alias("fingerprint"),
                        as_text(F.col("_edited_sketch")).alias("edited_fingerprint"),
                        likeness(F.col("sketch"), F.col("_edited_sketch")).alias("near_edited"),
                        likeness(F.col("sketch"), F.col("_next_sketch")).alias("near_next"))
