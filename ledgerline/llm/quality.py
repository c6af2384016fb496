"""Quality scores from attention-based multiple-instance learning.

Labels exist for documents, while what makes a document bad is often a few of its passages. Every passage of 50 words is
encoded; gated attention, learnt from the document labels alone, weighs the passages; and the weighted mean of their
encodings gives the score. Nothing but the text enters it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shingles import SPACE, text_chunks, word_hashes
from ledgerline.session import ship_package

PASSAGE_WORDS = 50
ACCEPTED = 0.3  # documents that score less are rejected
SIGNS = "\n.,!?|*#$%&:;-/\\<>(){}[]=_\"'@+"
_CLASS = np.full(256, 5, np.uint8)  # other control signs
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[128:] = 3
_CLASS[[9, 11, 12, 13, 32]] = 4
for _i, _sign in enumerate(SIGNS):
    _CLASS[ord(_sign)] = 6 + _i
CLASSES = 6 + len(SIGNS)
FEATURES = CLASSES + 4


def passage_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text a matrix with a row for each passage: shares of character classes, word lengths and repeated words."""
    for data, ends in text_chunks(texts):
        words, before = word_hashes(data, ends)
        counts = np.diff(before, prepend=0)
        passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
        first = np.concatenate([[0], np.cumsum(passages)[:-1]])
        doc = np.repeat(np.arange(len(ends)), counts)
        of_word = first[doc] + (np.arange(len(words)) - (before - counts)[doc]) // PASSAGE_WORDS
        total = int(passages.sum())
        # Every character belongs to the passage of the last word that has begun in its text.
        space = SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        starts = np.concatenate([[0], ends[:-1]])
        inner = starts[starts < len(data)]
        begins[inner] = ~space[inner]
        if len(words):
            number = np.cumsum(begins) - 1
            of_char = np.maximum(of_word[np.maximum(number, 0)], np.repeat(first, np.diff(ends, prepend=0)))
        else:
            of_char = np.repeat(first, np.diff(ends, prepend=0))
        chars = np.bincount(of_char * CLASSES + _CLASS[data], minlength=total * CLASSES).reshape(total, CLASSES)
        size = np.bincount(of_word, minlength=total)
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
        order = np.lexsort((words, of_word))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])
        some = np.maximum(size, 1)
        rest = [np.bincount(of_word[same], minlength=total) / some, np.bincount(of_word[order][new], minlength=total) / some,
                np.minimum(chars.sum(1) / some, 50) / 10, size / PASSAGE_WORDS]
        shares = np.sqrt(chars / np.maximum(chars.sum(1, keepdims=True), 1))
        yield from np.split(np.column_stack([shares, *rest]).astype(np.float32), first[1:])


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the output, fitted by ``fit``."""

    hidden: int = 24
    seed: int = 5
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        h = np.tanh(((x - w["mean"]) / w["scale"]) @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["what"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (t * g) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), counts))
        a = e / np.repeat(np.add.reduceat(e, starts), counts)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["out"] + w["out0"])))}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each bag of passages."""
        if not bags:
            return np.zeros(0)
        counts = np.array([len(b) for b in bags])
        return self._forward(np.concatenate(bags), np.cumsum(counts) - counts, counts)["p"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128,
            rate: float = 0.01) -> AttentionModel:
        """Learn from bags of passages and their 0/1 labels by Adam on the log loss."""
        random, d, k = np.random.default_rng(self.seed), FEATURES, self.hidden
        every = np.concatenate(bags) if bags else np.zeros((1, d), np.float32)
        shapes = {"encode": (d, k), "encode0": (k,), "what": (k, k), "gate": (k, k), "attend": (k,), "out": (k,), "out0": ()}
        w = self.weights = {n: random.normal(0, 0.3 if len(s) < 2 else s[0] ** -0.5, s) * (n[-1] != "0") for n, s in shapes.items()}
        w["mean"], w["scale"] = every.mean(0), every.std(0) + 0.02
        moments = {n: (np.zeros(s), np.zeros(s)) for n, s in shapes.items()}
        step = 0
        for epoch in range(epochs if bags else 0):
            for chosen in np.array_split(random.permutation(len(bags)), -(-len(bags) // batch)):
                x, y = np.concatenate([bags[i] for i in chosen]), labels[chosen]
                counts = np.array([len(bags[i]) for i in chosen])
                starts = np.cumsum(counts) - counts
                s = self._forward(x, starts, counts)
                dp = (s["p"] - y) / len(chosen)
                dz = np.repeat(dp[:, None] * w["out"], counts, 0)
                da = (dz * s["h"]).sum(1)
                de = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, starts), counts))
                dtg = de[:, None] * w["attend"]
                dt, dg = dtg * s["g"] * (1 - s["t"] ** 2), dtg * s["t"] * s["g"] * (1 - s["g"])
                dh = (s["a"][:, None] * dz + dt @ w["what"].T + dg @ w["gate"].T) * (1 - s["h"] ** 2)
                slopes = {"encode": ((x - w["mean"]) / w["scale"]).T @ dh, "encode0": dh.sum(0), "what": s["h"].T @ dt,
                          "gate": s["h"].T @ dg, "attend": (s["t"] * s["g"]).T @ de, "out": s["z"].T @ dp, "out0": dp.sum()}
                step += 1
                for n, slope in slopes.items():
                    m, v = moments[n]
                    slope = slope + 1e-4 * w[n]
                    m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
                    moments[n] = m, v
                    w[n] = w[n] - rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionModel:
    """Fit the model to at most ``sample`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with other or NULL values are ignored, and of several labels of
    a document the mean counts). Without any labelled document the model gives every text the score 0.5.
    """
    ship_package(docs.sparkSession)
    drawn = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(sample))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [b.astype("<f4").tobytes() for b in passage_features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column(1)], names=["bag", "quality"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
            .mapInArrow(encode, "bag binary, quality double").toPandas())
    rows = rows.sort_values(["bag", "quality"])  # the order must not depend on partitions
    bags = [np.frombuffer(b, "<f4").reshape(-1, FEATURES) for b in rows["bag"]]
    return AttentionModel().fit(bags, rows["quality"].to_numpy(float))


def quality_score(model: AttentionModel, text: str | Column = "text") -> Column:
    """The model's score of a text column, 0 to 1; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(list(passage_features(texts))), pa.float64())

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` scores ACCEPTED or more, with all their columns."""
    return docs.where(quality_score(train_quality(docs, labels)) >= ACCEPTED)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a model that has seen none of the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
