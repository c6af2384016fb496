"""Exact search for the largest inner products among vectors of different lengths.

Vectors are grouped into buckets by length, longest first. All queries search the first bucket, which gives each a score
that its results must reach. A bucket whose longest vector can't reach it is not searched at all. In the others the score
turns into a least cosine with the query. If that is small, only vectors that are long enough are looked at; if it is large,
only those whose component in one of the query's main directions can go with such a cosine. What is left is multiplied out.
Floating-point bounds carry a margin, so they never exclude a vector that an exact product would keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.session import checkpointed, ship_package

BUCKET_NUMBERS = 1 << 20  # components of one bucket, 8 MB
LANE_QUERIES = 1 << 15
LENGTH_STEPS = 256
COORDINATES_FROM = 0.5
MAIN_DIRECTIONS = 3
_MARGIN = 1e-7
_ROWS = ["bucket", "lane", "is_query", "vec_id", "vector", "norm", "least"]


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    matrix[rows, places] = column.flatten().to_numpy()
    return matrix


class Bucket:
    """The vectors of one bucket, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        order = np.argsort(-norms, kind="stable")
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats = self.vectors.astype(np.float64)
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _by_coordinate(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Component ``k`` of the vectors at length one, in order, and whose it is."""
        if k not in self.sorted:
            values = self.floats[:, k] / np.maximum(self.norms, 1e-300)
            order = np.argsort(values)
            self.sorted[k] = values[order], order
        return self.sorted[k]

    def candidates(self, query: np.ndarray, norm: float, least: int | None) -> np.ndarray | slice:
        """Where vectors may lie whose product with ``query`` is at least ``least``."""
        if least is None or least <= 0 or norm == 0:
            return slice(None)
        cosine = least / (norm * self.norms[0]) - _MARGIN if self.norms[0] else 2.0
        if cosine > 1:
            return slice(0, 0)
        if cosine < COORDINATES_FROM:
            return slice(0, int(np.searchsorted(-self.norms, -(least / norm) * (1 - _MARGIN), "right")))
        found = None
        for k in np.argsort(-np.abs(query))[:MAIN_DIRECTIONS]:
            # The vector's angle with axis k differs from the query's by no more than the angle between the two.
            own, apart = np.arccos(np.clip([query[k] / norm, cosine], -1, 1))
            low, high = np.cos(min(np.pi, own + apart)) - _MARGIN, np.cos(max(0.0, own - apart)) + _MARGIN
            values, order = self._by_coordinate(int(k))
            a, b = np.searchsorted(values, low, "left"), np.searchsorted(values, high, "right")
            if found is None or b - a < len(found):
                found = order[a:b]
        return found

    def top(self, query_id: int, query: np.ndarray, norm: float, least: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors but the query's own; equal scores go by id."""
        at = self.candidates(query, norm, least)
        # Doubles add up whole numbers exactly below 2 ** 53, and faster.
        exact = self.largest * int(np.abs(query).max(initial=0)) * len(query) < 2 ** 53
        scores = (self.floats[at] @ query.astype(np.float64)).astype(np.int64) if exact else self.vectors[at] @ query
        ids = self.ids[at]
        others = ids != query_id
        ids, scores = ids[others], scores[others]
        if len(ids) > k:
            keep = scores >= np.partition(scores, len(ids) - k)[len(ids) - k]
            ids, scores = ids[keep], scores[keep]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _search(rows: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each bucket for the queries sent to it; rows hold a bucket's vectors and its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, bucket = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            answers = []
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                piece = batch.slice(start, stop - start)
                ids, norms = piece.column(3).to_numpy(), piece.column(5).to_numpy()
                if current != tuple(keys[:2, start]):
                    current, parts, bucket = tuple(keys[:2, start]), [], None
                if not keys[2, start]:
                    parts.append((ids, _matrix(piece.column(4)), norms))
                    continue
                if bucket is None:
                    width = max((m.shape[1] for _, m, _ in parts), default=0)
                    matrices = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for _, m, _ in parts]
                    bucket = Bucket(np.concatenate([p[0] for p in parts]), np.concatenate(matrices),
                                    np.concatenate([p[2] for p in parts])) if parts else ()
                if not bucket:
                    continue
                width = bucket.vectors.shape[1]
                # Components that no vector of the bucket has would be multiplied with zeros.
                queries = _matrix(piece.column(4), width)[:, :width]
                for query_id, query, norm, least in zip(ids, queries, norms, piece.column(6).to_pylist()):
                    found, scores = bucket.top(query_id, query, norm, least, k)
                    answers.append((np.full(len(found), query_id), found, scores))
            if answers:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*answers)],
                                                 names=["query_id", "vec_id", "score"])

    return (rows.repartition("bucket", "lane").sortWithinPartitions("bucket", "lane", "is_query")
            .mapInArrow(search, "query_id long, vec_id long, score long"))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, bucket_numbers: int = BUCKET_NUMBERS) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products, or all if there are fewer.

    Takes ``vec_id`` and ``vector``, an array of whole numbers whose products fit into 64 bits; ``is_query`` marks the rows to
    search for. Shorter arrays count as filled up with zeros. Rows with a NULL id, vector or component take no part; of rows
    with one id only the smallest vector does. Other columns are ignored. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``; equal scores go by ``vec_id``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    marked = (usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
              .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
              .withColumn("wanted", is_query))
    rows, width, wanted = marked.agg(F.count("*"), F.max(F.size("vector")), F.count_if("wanted")).first()
    buckets = rows * max(1, width or 0) // bucket_numbers + 1
    lanes = wanted // LANE_QUERIES + 1
    # Ids part vectors of equal length, of which there may be any number.
    stored = checkpointed(marked.repartitionByRange(buckets, F.desc("norm"), "vec_id")
                          .withColumn("bucket", F.spark_partition_id()))
    held = stored.select("bucket", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(False).alias("is_query"),
                         "vec_id", "vector", "norm", F.lit(None).cast("long").alias("least"))
    queries = stored.where("wanted").select(
        F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).cast("int").alias("lane"), F.lit(True).alias("is_query"), "vec_id", "vector", "norm")

    steps = (stored.groupBy(F.floor(F.col("bucket") * LENGTH_STEPS / buckets).alias("step"))
             .agg(F.max("norm").alias("norm"), F.max("bucket").alias("last"), F.min("bucket").alias("first")).orderBy("step").collect())
    longest = steps[0]["first"] if steps else 0
    first = checkpointed(_search(held.where(F.col("bucket") == longest).unionByName(
        queries.withColumn("bucket", F.lit(longest)).withColumn("least", F.lit(None).cast("long"))), k))
    least = (first.groupBy(F.col("query_id").alias("vec_id"))
             .agg(F.when(F.count("*") == k, F.min("score")).alias("least")))
    rest = queries.join(least, "vec_id", "left")
    reachable = [F.when(F.col("least").isNull() | (F.col("norm") * s["norm"] * (1 + _MARGIN) >= F.col("least")), s["last"]) for s in steps]
    last = F.array_max(F.array(F.lit(longest), *reachable))
    rest = (rest.withColumn("last", last).where(F.col("last") > longest)
            .withColumn("bucket", F.explode(F.sequence(F.lit(longest + 1), "last"))))
    found = first.unionByName(_search(held.where(F.col("bucket") > longest).unionByName(rest.select(_ROWS)), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Floats as floor(scale * x), NULL for vectors that hold a NULL or a value that isn't finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def run_top_products(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five best partners of every embedding whose id is divisible by ``every``, among all embeddings."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products(embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % every == 0)
