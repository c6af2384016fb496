"""Phrases whose words come together more often than apart, with exact counts per language.

Candidates are found by partitioning. Texts are cut into shards of bounded size, and each shard is mined completely, with
a support lowered in proportion to its share of all words: a phrase that is frequent overall reaches the lowered support
in at least one shard. The locally frequent phrases of all shards together are then counted exactly over all texts.

Phrases are counted as numbers of frequent words, as no other word can be part of a frequent phrase. Sorted and compressed,
they take a few bytes each in a shuffle. With more shards than the support, every local support is one and all phrases of
frequent words are counted, which are fewer than ``longest`` for each word of the texts.

The union of the locally frequent phrases is kept as a bitmap of fixed size, by hash. Phrases that share a bit with one
are counted as well and then fall short of the support, so the result stays exact however full the bitmap is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.shingles import mix, text_chunks, word_hashes
from ledgerline.llm.words import BLANKS, split_words
from ledgerline.session import checkpointed, ship_package

SHARD_BYTES = 64 << 20
COUNTED_BYTES = 8 << 20  # exact counting needs more memory for a word than mining, and no whole shards
BATCH_ROWS = 1 << 16
_BLOCK_WORDS = 1 << 20
SLOT_BITS = 27
_PIECE_BITS = 32768  # what one row of Spark's bitmap functions holds
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", 10, 11, 12, 13]] = True
_GAPS = BLANKS | _PIECE_ENDS
_SPACED = np.where(_GAPS, 32, np.arange(256)).astype(np.uint8)
BUCKET_PHRASES = 4 << 20  # counted at once, at most on average


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int, named: bool) -> Iterator[dict[str, tuple]]:
    """A task's texts in shards of about ``shard_bytes``.

    Per language: the hash of every word, whether it follows the word before it without a border and, if ``named``, the words.
    """
    # Growing byte arrays, as joining many small arrays would take their memory twice.
    shard, size = defaultdict(lambda: (bytearray(), bytearray(), [])), 0

    def joined() -> dict[str, tuple]:
        return {lang: (np.frombuffer(hashes, np.uint64), np.frombuffer(follows, bool),
                       pa.chunked_array(words).combine_chunks().dictionary_encode() if named else None) for lang, (hashes, follows, words) in shard.items()}

    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            for data, ends in text_chunks(batch.column(1).filter(pc.equal(langs, lang))):
                hashes = word_hashes(_SPACED[data], ends)[0] ^ np.uint64(crc32(lang.encode()))
                if len(hashes):
                    words, starts = split_words(data, ends, _GAPS, lower=True)
                    piece = np.cumsum(_PIECE_ENDS[data])[starts] + np.searchsorted(ends, starts, "right")
                    shard[lang][0].extend(memoryview(hashes).cast("B"))
                    shard[lang][1].extend(memoryview(np.diff(piece, prepend=-1) == 0).cast("B"))
                    if named:
                        shard[lang][2].append(words)
                size += len(data)
                if size >= shard_bytes:
                    whole = joined()
                    shard.clear()
                    size = 0
                    yield whole
                    del whole
    yield joined()


def _slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - slot_bits)).astype(np.int64)


def _phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each place on."""
    total = np.full(max(0, len(words) - size + 1), np.uint64(size))
    for k in range(size):
        total = mix(total ^ words[k:k + len(total)])
        total += np.uint64(k)
    return total


def _phrase_places(usable: np.ndarray, follows: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` usable words stand in a row within a piece, for each place."""
    last = max(0, len(usable) - size + 1)
    return reduce(np.logical_and, [usable[k:k + last] for k in range(size)] + [follows[k:k + last] for k in range(1, size)])


def _phrases(words: np.ndarray, usable: np.ndarray, follows: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all phrases of ``size`` usable words, made block by block, as a shard's words fill much memory."""
    found, n = np.empty(len(words), np.uint64), 0
    for at in range(0, len(words), _BLOCK_WORDS):
        block = slice(at, at + _BLOCK_WORDS + size - 1)
        hashes = _phrase_hashes(words[block], size)[_phrase_places(usable[block], follows[block], size)]
        found[n:n + len(hashes)] = hashes
        n += len(hashes)
    return found[:n]


def _repeated(phrases: np.ndarray, times: int) -> np.ndarray:
    """The different hashes that occur ``times`` times or more, rising; sorts ``phrases`` in place.

    Phrases of equal hash count together, which can only add candidates.
    """
    phrases.sort()
    last = max(0, len(phrases) - times + 1)
    repeated = phrases[times - 1:] == phrases[:last]
    repeated[1:] &= phrases[1:last] != phrases[:max(0, last - 1)]
    return phrases[:last][repeated]


def _in_bitmap(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0


def _set_bits(bitmap: np.ndarray, slots: np.ndarray) -> None:
    """Set the bits of rising ``slots``."""
    if len(slots):
        places = slots >> 3
        first = np.flatnonzero(np.diff(places, prepend=-1))
        bitmap[places[first]] |= np.bitwise_or.reduceat((1 << (slots & 7)).astype(np.uint8), first)


def _broadcast_bitmap(pieces: DataFrame, slot_bits: int):
    """Pieces of a bitmap of 2 ** slot_bits bits united and sent to all tasks."""
    bitmap = np.zeros(max(_PIECE_BITS, 1 << slot_bits) // 8, np.uint8)
    for piece, bits in pieces.groupBy("piece").agg(F.bitmap_or_agg("bits")).collect():
        bitmap[piece * _PIECE_BITS // 8:(piece + 1) * _PIECE_BITS // 8] = np.frombuffer(bits, np.uint8)
    return pieces.sparkSession.sparkContext.broadcast(bitmap)


class _Vocabulary:
    """The frequent words of all languages, numbered from 1 on; 0 stands for no word."""

    def __init__(self, words: pa.Table):
        words = words.sort_by([("lang", "ascending"), ("f", "descending")])  # small numbers are compressed well
        self.names = words["phrase"].cast(pa.string()).combine_chunks()
        self.langs = words["lang"].cast(pa.string()).combine_chunks().dictionary_encode()
        codes = self.langs.indices.to_numpy()
        starts = np.searchsorted(codes, np.arange(len(self.langs.dictionary) + 1)).tolist()
        self.places = {lang: (start, end - start) for lang, start, end in zip(self.langs.dictionary.to_pylist(), starts, starts[1:])}

    def hashes(self) -> np.ndarray:
        """The hash of every word, as in shards."""
        hashes = [word_hashes(data, ends)[0] for data, ends in text_chunks(self.names)]
        seeds = np.array([crc32(lang.encode()) for lang in self.places], np.uint64)
        return np.concatenate([np.zeros(0, np.uint64), *hashes]) ^ seeds[self.langs.indices.to_numpy()]

    def numbers(self, lang: str, words: pa.DictionaryArray) -> np.ndarray:
        start, length = self.places.get(lang, (0, 0))
        found = pc.index_in(words.dictionary, value_set=self.names.slice(start, length))
        return pc.fill_null(pc.add(found, start + 1), 0).to_numpy()[words.indices.to_numpy()]

    def phrases(self, numbers: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Languages and texts of phrases, whose first, second and further words are the rows of ``numbers``."""
        words = [self.names.take(pa.array(row - 1, mask=row == 0)) for row in numbers]
        return self.langs.take(pa.array(numbers[0] - 1)).cast(pa.string()), pc.binary_join_element_wise(*words, " ", null_handling="skip")


def _summed(phrases: np.ndarray, times: int = 1) -> np.ndarray:
    """The different phrases that occur ``times`` times or more; rows hold the numbers of their words and, last, their counts."""
    names = [str(k) for k in range(len(phrases))]
    sums = pa.table(list(phrases), names).group_by(names[:-1], use_threads=False).aggregate([(names[-1], "sum")])
    sums = sums.filter(pc.greater_equal(sums[f"{names[-1]}_sum"], times))
    return np.stack([sums[name].to_numpy() for name in [*names[:-1], f"{names[-1]}_sum"]])


def _packed(phrases: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Counted phrases dealt into buckets by their words: a compressed row for each bucket that has any."""
    hashes = reduce(lambda total, row: mix(total ^ row.astype(np.uint64)), phrases[:-1], np.uint64(0))
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort([*phrases[-2::-1], bucket])
    phrases, bucket = phrases.astype(np.int32)[:, order], bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [phrases[:, start:end] for start, end in zip(starts, [*starts[1:], len(bucket)])]
    # Bytes of equal weight stand together, as the high ones are mostly zero.
    packed = [pa.compress(part.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True) for part in parts]
    return pa.record_batch([pa.array(bucket[starts]), pa.array([part.shape[1] for part in parts], pa.int32()), pa.array(packed, pa.binary())],
                           ["bucket", "phrases", "packed"])


def _unpacked(packed: bytes, phrases: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * phrases * columns, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).reshape(columns, phrases)


def frequent_phrases(docs: DataFrame, support: int, longest: int = 4, shard_bytes: int = SHARD_BYTES,
                     slot_bits: int = SLOT_BITS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``support`` times in a language, and words per language.

    Returns ``lang, phrase, size, f`` and ``lang, n``. See ``collocations`` for how texts are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, COUNTED_BYTES, named=True):
            for lang, (_, _, words) in shard.items():
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                for names, n in [(pa.nulls(1, pa.string()), np.array([len(words)])), (words.dictionary, counts)]:
                    for at in range(0, len(names), BATCH_ROWS):
                        part = names.slice(at, BATCH_ROWS)
                        columns = [pa.array([lang] * len(part), pa.string()), part, pa.array(n[at:at + BATCH_ROWS])]
                        yield pa.record_batch(columns, ["lang", "phrase", "f"])

    # A row without a word counts all words of its language.
    words = checkpointed(texts.mapInArrow(count_words, "lang string, phrase string, f long").groupBy("lang", "phrase")
                         .agg(F.sum("f").alias("f")).where(F.col("phrase").isNull() | (F.col("f") >= support)))
    per_lang = words.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    frequent_words = words.where("phrase IS NOT NULL")
    total = per_lang.agg(F.sum("n")).first()[0] or 1
    vocabulary = _Vocabulary(frequent_words.toArrow())
    bitmap = np.zeros(max(_PIECE_BITS, 1 << slot_bits) // 8, np.uint8)
    _set_bits(bitmap, np.sort(_slots(_phrase_hashes(vocabulary.hashes(), 1), slot_bits)))
    known_words, vocabulary = spark.sparkContext.broadcast(bitmap), spark.sparkContext.broadcast(vocabulary)

    def usable(hashes: np.ndarray) -> np.ndarray:
        blocks = [hashes[at:at + _BLOCK_WORDS] for at in range(0, len(hashes), _BLOCK_WORDS)]
        return np.concatenate([_in_bitmap(known_words.value, _slots(_phrase_hashes(b, 1), slot_bits)) for b in blocks])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(max(_PIECE_BITS, 1 << slot_bits) // 8, np.uint8)
        for shard in _shards(batches, shard_bytes, named=False):
            local = ceil(support * sum(len(hashes) for hashes, _, _ in shard.values()) / total)
            while shard:
                hashes, follows, _ = shard.popitem()[1]
                known = usable(hashes)
                for size in range(2, longest + 1):
                    frequent = _repeated(_phrases(hashes, known, follows, size), local)
                    for at in range(0, len(frequent), _BLOCK_WORDS):
                        _set_bits(found, _slots(frequent[at:at + _BLOCK_WORDS], slot_bits))
        rows = found.reshape(-1, _PIECE_BITS // 8)
        for piece in np.flatnonzero(rows.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.array([rows[piece].tobytes()])], names=["piece", "bits"])

    # As many partitions in a task as make a shard: smaller ones would lower the local support for nothing.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    partitions = texts.rdd.getNumPartitions()
    shards = texts.coalesce(ceil(partitions / max(1, shard_bytes * partitions // size)))
    candidates = _broadcast_bitmap(shards.mapInArrow(mine, "piece long, bits binary"), slot_bits)

    buckets = ceil(total * (longest - 1) / BUCKET_PHRASES)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, COUNTED_BYTES, named=True):
            counted = [np.zeros((longest + 1, 0), np.int64)]
            for lang, (hashes, follows, words) in shard.items():
                numbers = vocabulary.value.numbers(lang, words)
                for size in range(2, longest + 1):
                    chosen = _phrase_places(numbers > 0, follows, size)
                    chosen &= _in_bitmap(candidates.value, _slots(_phrase_hashes(hashes, size), slot_bits))
                    at = np.flatnonzero(chosen)
                    phrases = np.zeros((longest + 1, len(at)), np.int32)
                    for k in range(size):
                        phrases[k] = numbers[at + k]
                    phrases[-1] = 1
                    counted.append(_summed(phrases))
            yield _packed(np.concatenate(counted, axis=1), buckets)

    def add_counts(bucket: pa.Table) -> pa.Table:
        parts = [_unpacked(packed, n, longest + 1) for packed, n in zip(bucket["packed"].to_pylist(), bucket["phrases"].to_pylist())]
        phrases = _summed(np.concatenate(parts, axis=1), support)
        langs, names = vocabulary.value.phrases(phrases[:-1])
        sizes = (phrases[:-1] > 0).sum(axis=0).astype(np.int32)
        return pa.table([langs, names, pa.array(sizes), pa.array(phrases[-1])], ["lang", "phrase", "size", "f"])

    phrases = checkpointed(texts.mapInArrow(count_candidates, "bucket int, phrases int, packed binary")
                           .groupBy("bucket").applyInArrow(add_counts, "lang string, phrase string, size int, f long"))
    return phrases.unionByName(frequent_words.withColumn("size", F.lit(1))), per_lang


def _part(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, support: int = 30, top: int = 2000, longest: int = 4,
                 shard_bytes: int = SHARD_BYTES, slot_bits: int = SLOT_BITS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how rarely their parts occur without each other.

    Texts (``text``, ``lang``) are lower-cased in A-Z, cut into pieces at ``. , ; : ! ?`` and line ends, and the pieces into
    words at spaces and tabs. A phrase occurring ``a`` times is cut in two parts that occur ``l`` and ``r`` times, anywhere;
    its score is floor(2000000 * a / (l + r)), at the cut where that is lowest, and at the first such cut. Phrases that
    mostly occur inside one longer phrase, at least 80 times in 100, are left out. Equal scores are ordered by ``a``, then
    by the phrase's bytes. NULL texts count as empty, a NULL ``lang`` is ``und``, each repeated row counts, other columns are
    ignored, and a language without frequent phrases gives no row. Returns ``lang, rank, phrase, a, l, r, n, score``, with
    ``n`` the number of all words of the language.
    """
    found, per_lang = frequent_phrases(docs, support, longest, shard_bytes, slot_bits)
    phrases = found.where("size > 1").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("head"),
                       _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    scored = (cuts.join(found.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
              .join(found.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")))
    best = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = (inner.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase"))
              .agg(F.max("a").alias("longer")))
    absorbed = F.expr("100 * CAST(longer AS DECIMAL(20, 0)) >= 80 * CAST(a AS DECIMAL(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(around, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(per_lang, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
