"""Find personal data in texts: known formats, and what a skip-chain conditional random field infers from them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format and checksum. In every document a
random field then labels the words: a word's shape, its neighbours' labels, and skip edges between distant mentions of one
thing (a phone number written again without its prefix, or the name of an address on its own) share potentials, and
loopy message passing carries labels between the mentions. The potentials of shapes and neighbours are trained
piecewise: each is the smoothed log share of its labels over the documents with format matches. A mention without a format of
its own that repeats a match has no known label, so it isn't counted there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import SPANS, Span, count_of, joined, span_column
from ledgerline.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\s]+")
EDGE_SIGNS = ".,;:!?\"'()[]{}<>*#$%&|"
SURE = 0.95
AGREE = 0.99  # how often two mentions of one thing have one label for that reason
NAME = "name"
# Mailbox names for roles by RFC 2142, which are common words: elsewhere in a text they name nobody.
ROLES = frozenset("info marketing sales support abuse noc security postmaster hostmaster usenet news webmaster www uucp ftp".split())
ROUNDS = 8


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        floor = match.end() if match else at + 1
        if match:
            yield "email", start, floor
        at = text.find("@", floor)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Personal data by format, leftmost and without overlaps per kind, by kind and then start."""
    spans = list(_emails(text))
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) 
                  if all(int(part.lstrip("0")[:4] or 0) < 256 for part in m.groups())]
        for m in CARD.finditer(text):
            if 16 <= m.end() - m.start() <= 37:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


@lru_cache(1 << 16)
def shape(word: str) -> str:
    """The kinds of characters in a word, up to six runs: letters a, digits 9, other signs as they are or as ?."""
    runs = ""
    for c in word[:64]:
        c = "9" if c.isdigit() else "a" if c.isalpha() else c if c in ".-@+_/:" else "?"
        if runs[-1:] != c:
            runs += c
            if len(runs) == 6:
                break
    return runs


@lru_cache(1 << 16)
def _mention(word: str) -> tuple[str | None, str]:
    """What may make two words mentions of one thing: the last seven digits, if any, and a name in lower case."""
    digits = "".join(DIGIT.findall(word))
    return (digits[-7:] if len(digits) >= 7 else None), word.split("@")[0].lower()


def _repeats(text: str) -> bool:
    """Whether a text without addresses has two mentions of one thing."""
    seen = set()
    for word in text.split():
        if not word.isalpha() and len(word := word.strip(EDGE_SIGNS)) >= 4:
            digits, name = _mention(word)
            key = digits or (name if len(name) >= 4 and not name.isalpha() else None)
            if key in seen:
                return True
            if key:
                seen.add(key)
    return False


def word_graph(text: str, spans: list[Span]) -> tuple[list[tuple[int, int]], list[str], np.ndarray, np.ndarray]:
    """Words of a text as (start, end), their shapes, their labels by format (0: none) and the skip edges.

    Each mention is linked with the first one of the same thing, so no two are more than two steps apart, and the edges grow
    with the text, not with the square of repeats. Purely alphabetic words are mentions only where they are the name of an
    address in the text, and not that of a role. Such names have the shape NAME.
    """
    names = {text[start:text.index("@", start)].strip(EDGE_SIGNS).lower() for kind, start, _ in spans if kind == "email"} - ROLES
    places, shapes, pairs, known = [], [], [], {}
    for m in WORD.finditer(text):
        word = m[0].strip(EDGE_SIGNS)
        if not word:
            continue
        start = m.start() + m[0].index(word)
        digits, name = _mention(word)
        key = digits or (name if len(name) >= 4 and (name in names or not name.isalpha()) else None)
        if key is not None:
            if key in known:
                pairs.append((known[key], len(places)))
            known.setdefault(key, len(places))
        places.append((start, start + len(word)))
        shapes.append("#" + shape(word) if digits else NAME if key in names and "@" not in word else shape(word))
    labels = np.zeros(len(places), np.int64)
    starts, ends = np.array(places, np.int64).reshape(-1, 2).T
    for kind, start, end in spans:
        labels[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end)] = KINDS.index(kind) + 1
    return places, shapes, labels, np.array(pairs, np.int64).reshape(-1, 2)


def _mentions(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` words the first mention of the same thing; pairs come in order of their second word."""
    first = np.arange(n)
    for a, b in pairs.tolist():
        first[b] = first[a]
    return first


def train_field(docs: DataFrame) -> dict[str, np.ndarray]:
    """Log potentials by shape ("s" and the shape), for neighbours ("chain") and skip edges ("skip"), and of any word ("all").

    Counts labels over all documents with a format match. There are at most a few thousand shapes, so the collected table
    is small at any input size.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                if spans := base_spans(text):
                    _, shapes, labels, pairs = word_graph(text, spans)
                    first = _mentions(len(labels), pairs)
                    known = (labels > 0) | ~np.isin(first, first[labels > 0])
                    seen.update(("s" + s, 0, b) for s, b, k in zip(shapes, labels.tolist(), known.tolist()) if k)
                    both = known[:-1] & known[1:]
                    seen.update(("chain", a, b) for a, b in zip(labels[:-1][both].tolist(), labels[1:][both].tolist()))
        if seen:
            yield pa.RecordBatch.from_pylist([{"part": p, "a": a, "b": b, "n": n} for (p, a, b), n in seen.items()])

    counts = docs.select("text").mapInArrow(count, "part string, a long, b long, n long")
    k = len(KINDS) + 1
    tables: dict[str, np.ndarray] = {"chain": np.zeros((k, k))}
    for part, a, b, n in counts.groupBy("part", "a", "b").agg(F.sum("n")).collect():
        tables.setdefault(part, np.zeros((1, k)))[a, b] += n
    chain = tables.pop("chain")
    labels = sum((t[0] for t in tables.values()), np.full(k, 0.5))
    share = labels / labels.sum()
    chance = np.outer(share, share)
    field = {part: np.log((t + share) / (t.sum() + 1)) for part, t in tables.items()}
    # Pairs are scored against chance, so that frequent labels don't count twice.
    return field | {"all": np.log(share[None]), "chain": np.log((chain + chance) / (chain.sum() + 1) / chance),
                    "skip": np.log(AGREE * np.diag(1 / share) + 1 - AGREE)}


def pass_messages(nodes: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of each node after loopy belief propagation.

    ``nodes`` holds log potentials by node and label, ``edges`` pairs of nodes, and ``potentials`` the log potentials of each
    edge by the labels of its first and second node.
    """
    source = np.concatenate([edges[:, 0], edges[:, 1]])
    target = np.concatenate([edges[:, 1], edges[:, 0]])
    factor = np.exp(np.concatenate([potentials, potentials.transpose(0, 2, 1)]))
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), nodes.shape[1]))

    def beliefs() -> np.ndarray:
        return nodes + np.stack([np.bincount(target, m, len(nodes)) for m in messages.T], 1)

    for _ in range(rounds if len(edges) else 0):
        known = beliefs()[source] - messages[back]
        known = np.exp(known - known.max(1, keepdims=True))
        new = np.log(np.einsum("ea,eab->eb", known, factor) + 1e-30)
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))  # damped, or cycles may oscillate
    found = beliefs() if len(edges) else nodes
    found = np.exp(found - found.max(1, keepdims=True))
    return found / found.sum(1, keepdims=True)


def infer_spans(text: str, known: list[Span], field: dict[str, np.ndarray]) -> list[Span]:
    """Words outside the ``known`` spans that the field labels as personal data almost surely, as ``linked_<kind>``."""
    if not known and not _repeats(text):
        return []
    places, shapes, labels, pairs = word_graph(text, known)
    nodes = np.concatenate([field.get("s" + s, field["all"]) for s in shapes])
    # The shapes and neighbours of all mentions of one thing are one piece of evidence, not one each.
    first = _mentions(len(places), pairs)
    weight = 1 / np.bincount(first)[first]
    nodes = field["all"] + (nodes - field["all"]) * weight[:, None]
    sure = labels > 0
    nodes[sure] = -20
    nodes[sure, labels[sure]] = 0
    chain = np.arange(len(places) - 1)
    edges = np.concatenate([np.stack([chain, chain + 1], 1), pairs])
    potentials = np.concatenate([field["chain"] * np.minimum(weight[:-1], weight[1:])[:, None, None],
                                 np.repeat(field["skip"][None], len(pairs), 0)])
    chances = pass_messages(nodes, edges, potentials)
    best = chances.argmax(1)
    picked = np.flatnonzero((best > 0) & (chances.max(1) >= SURE) & ~sure)
    return [(f"linked_{KINDS[best[i] - 1]}", *places[i]) for i in picked]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of every row of ``docs`` (``doc_id``, ``text``), as ``spans`` and, by format only, ``base``.

    Both are arrays of (kind, start, end) by kind and then start; inferred kinds come last. NULL text counts as empty; rows
    without personal data have empty arrays, repeated rows each have their own, and other columns are ignored.
    """
    field = train_field(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, both = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = base_spans(text)
                base.append(known)
                both.append(known + sorted(infer_spans(text, known, field)))
            yield pa.RecordBatch.from_arrays([batch.column(0), span_column(base), span_column(both)],
                                             names=["doc_id", "base", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, f"doc_id long, base {SPANS}, spans {SPANS}"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much personal data of each format it holds, with a digest of it and the list of all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *[count_of("base", kind) for kind in KINDS],
                        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
