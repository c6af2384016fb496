"""Find credentials in texts: known formats, and stretches whose characters look drawn at random.

Known formats are assignments to names such as ``password``, cloud access keys and long hexadecimal strings. Beyond
them, a window slides over every long unbroken string, and its Shannon entropy is kept up to date from character counts, so
each step costs the same however wide the window is. What counts as random depends on the characters in use, because
hexadecimal digits can't reach the entropy of mixed letters. Identifiers that are public by nature are allowed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import SPANS, Span, count_of, joined, span_column
from ledgerline.session import ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Character classes from narrow to wide, with the bits per character from which a window counts as random.
CLASSES = ((re.compile(r"[0-9]+"), None), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
           (re.compile(r"[a-z]+|[A-Z]+"), 3.9), (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.6), (re.compile(r".+"), 3.8))
# UUIDs, words joined by dashes, underscores or slashes, and rows of one repeated unit are not secrets.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[/_=-]*([A-Za-z]{1,19}[/_=-]+)*[A-Za-z]{1,19}[/_=-]*|(.{1,8}?)\3+")
_BITS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(text: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """The merged windows of ``text`` with at least ``threshold`` bits of entropy per character."""
    bits = _BITS if window == WINDOW else [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts = Counter(text[:window])
    load = sum(bits[n] for n in counts.values())  # entropy = log2(window) - load / window
    limit = (log2(window) - threshold) * window + 1e-9
    found: list[tuple[int, int]] = []
    for end in range(window, len(text) + 1):
        if end > window:
            gone, new = text[end - window - 1], text[end - 1]
            if gone != new:
                load += bits[counts[gone] - 1] - bits[counts[gone]] + bits[counts[new] + 1] - bits[counts[new]]
                counts[gone] -= 1
                counts[new] += 1
        if load <= limit:
            start = end - window
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def base_spans(text: str) -> list[Span]:
    """Known formats, leftmost and without overlaps per kind, by start and then kind; assigned values have 6+ characters."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """Random-looking stretches outside the ``known`` spans and the allow-list.

    What a known span leaves of a longer string is judged on its own, so a secret joined to a known one is found too.
    """
    spans, begin = [], 0
    for start, end in [*sorted((s, e) for _, s, e in known), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text[begin:start]):
            threshold = next(t for letters, t in CLASSES if letters.fullmatch(m[0]))
            if threshold is not None and not ALLOWED.fullmatch(m[0]):
                at = begin + m.start()
                spans += [("random", at + a, at + b) for a, b in random_stretches(m[0], threshold)]
        begin = max(begin, end)
    return spans


def find_secrets(docs: DataFrame) -> DataFrame:
    """All spans of every row of ``docs`` (``doc_id``, ``text``), as ``spans`` and, known formats only, ``base``.

    Both are arrays of (kind, start, end) in order of start and then kind. NULL text counts as empty; rows without secrets
    have empty arrays, repeated rows each have their own, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, both = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = base_spans(text)
                base.append(known)
                both.append(sorted(known + random_spans(text, known), key=lambda s: (s[1], KINDS.index(s[0]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), span_column(base), span_column(both)],
                                             names=["doc_id", "base", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, f"doc_id long, base {SPANS}, spans {SPANS}"))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each known format it holds, with a digest of them and the list of all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[count_of("base", kind) for kind in KINDS[:3]],
                        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
