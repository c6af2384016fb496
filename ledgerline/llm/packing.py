"""Pack tokenized documents into training sequences by a plan over the histogram of their lengths.

Best-fit decreasing places documents by length alone, so it runs on the counts of at most ``capacity`` different
lengths and yields runs such as "the first 900 documents of 700 tokens go two each to sequences 40 to 489". Each
document then finds its place by joining its length and its rank among documents of that length with the runs.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ordering import hash_bucket, running_total
from ledgerline.llm.tokens import load_encoder
from ledgerline.session import checkpointed, ship_package

CAPACITY = 2048
END_OF_TEXT = 0


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``) and cut it into pieces of at most ``capacity`` ids.

    A document is the ids of its text followed by END_OF_TEXT; NULL text is empty, so every row has a piece. Only
    longer documents are cut, and only their first piece is shorter than ``capacity``. Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and, on request, ``ids``.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_dir)
        for batch in batches:
            rows, parts = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                begin, end, piece = 0, (len(ids) - 1) % capacity + 1, 0
                while begin < len(ids):
                    part = ids[begin:end]
                    rows.append((doc_id, piece, begin, end - begin, zlib.crc32(part.tobytes())))
                    if with_ids:
                        parts.append(part.astype(np.int32))
                    begin, end, piece = end, end + capacity, piece + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            if with_ids and rows:
                columns.append(pa.array(parts, pa.list_(pa.int32())))
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``counts`` documents per length.

    Returns runs (length, first rank, documents, documents per sequence, first sequence, offset there): documents of one
    length, in order of rank, fill consecutive sequences that all had the same room left.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # tokens free -> ranges (first sequence, how many)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r, ranges in room.items() if r >= length and ranges), default=None)
            if free is None:
                free, opened = capacity, -(-left // (capacity // length))
                room[free].append((sequences, opened))
                sequences += opened
            each = free // length
            first, n = room[free].pop()
            full = min(n, left // each)
            parts = [(full, each)] if full else []
            if full < n and left - full * each < each and left > full * each:
                parts.append((1, left - full * each))
            for many, placed in parts:
                runs.append((length, rank, many * placed, placed, first, capacity - free))
                if free > placed * length:
                    room[free - placed * length].append((first, many))
                first, n, rank, left = first + many, n - many, rank + many * placed, left - many * placed
            if n:
                room[free].append((first, n))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``; each sequence is filled without gaps from 0."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    runs = pieces.sparkSession.createDataFrame(
        best_fit(counts, capacity),
        "_length long, _first long, _many long, _each long, _sequence long, _offset long")
    key = ["doc_id", "piece", "ids_crc32"]
    ranked = running_total(pieces, ["length"], hash_bucket(*key), key, F.lit(1), "_rank")
    place = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                        & (F.col("_rank") < F.col("_first") + F.col("_many")))
            .select(pieces.columns + [
                (F.col("_sequence") + F.floor(place / F.col("_each"))).cast("long").alias("sequence_id"),
                (F.col("_offset") + place % F.col("_each") * F.col("length")).cast("long").alias("offset")]))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each row of ``docs`` goes: the columns of ``token_pieces`` with ``sequence_id`` and ``offset``.

    Repeated rows are packed as often as they occur, other columns are ignored, and an empty table gives an empty
    result.
    """
    return pack_pieces(checkpointed(token_pieces(docs, capacity, tokenizer_dir)), capacity)


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and its ``ids``, at most ``capacity`` of them."""
    pieces = checkpointed(token_pieces(docs, capacity, tokenizer_dir, with_ids=True))
    return (pack_pieces(pieces, capacity).groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_parts"))
            .select("sequence_id", F.flatten("_parts.ids").alias("ids")))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
