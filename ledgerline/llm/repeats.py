"""Passages of whole texts that repeat with a fixed period, such as looped output, menus and pasted blocks.

A run is a stretch of consecutive words in which words ``period`` apart are identical, at least twice as long as its
smallest period and extended as far as it goes. Every run of period q spans two neighbouring points of the grid 0, q, 2q, ...
so that only n/1 + n/2 + ... pairs of places are looked at, and each pair with equal words tells by its longest common
extensions to both sides how far the period holds.

Extensions are found with a difference cover: only the suffixes at places whose remainder by 31 lies in the cover are sorted.
For any two places there is a step below 31 that leads both to such places. So a few words are compared directly, and the
rest is a minimum over a range of the sorted suffixes' common prefixes, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shingles import text_chunks
from ledgerline.llm.words import BLANKS, split_words
from ledgerline.session import ship_package

MODULUS = 31
COVER = [0, 1, 3, 8, 12, 18]  # each remainder by 31 but 0 is the difference of exactly one pair of these
PAIRS_AT_ONCE = 1 << 20
_IN_COVER = np.isin(np.arange(MODULUS), COVER)
_STEP = np.array([[next(d for d in range(MODULUS) if _IN_COVER[(a + d) % MODULUS] and _IN_COVER[(b + d) % MODULUS])
                   for b in range(MODULUS)] for a in range(MODULUS)])


class CommonExtensions:
    """Answers how many words from two places on are the same."""

    def __init__(self, codes: np.ndarray):
        self.codes, n = codes, len(codes)
        places = np.flatnonzero(_IN_COVER[np.arange(n) % MODULUS])
        self.index = np.full(n, -1)
        self.index[places] = np.arange(len(places))
        padded = np.concatenate([codes + 1, np.zeros(MODULUS, codes.dtype)]).astype(">u4")
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[places])
        rank = np.unique(blocks.view(f"S{4 * MODULUS}").ravel(), return_inverse=True)[1]
        # Ranks by the first 31, 62, 124, ... words; a place and the one that many words on are sampled alike.
        self.levels, reach = [rank], MODULUS
        while rank.max() < len(places) - 1:
            later = places + reach
            following = np.where(later < n, rank[self.index[np.minimum(later, n - 1)]] + 1, 0)
            rank = np.unique(rank * (len(places) + 1) + following, return_inverse=True)[1]
            self.levels.append(rank)
            reach *= 2
        self.rank = rank
        ordered = places[np.argsort(rank)]
        self.table = [self._prefixes(ordered[:-1], ordered[1:])]
        while 2 ** len(self.table) <= len(self.table[0]):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """Common words from ``a`` and ``b`` on, comparing at most ``most``, which is below 31."""
        same, active = np.zeros(len(a), np.int64), np.arange(len(a))
        for t in range(MODULUS):
            x, y = a[active] + t, b[active] + t
            go_on = (np.maximum(x, y) < len(self.codes)) & (t < (most if np.isscalar(most) else most[active]))
            active, x, y = active[go_on], x[go_on], y[go_on]
            active = active[self.codes[x] == self.codes[y]]
            if not len(active):
                break
            same[active] += 1
        return same

    def _prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from sampled places on, by ranks of ever shorter stretches."""
        same = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            x, y = a + same, b + same
            inside = np.flatnonzero(np.maximum(x, y) < len(self.codes))
            rank = self.levels[level]
            equal = inside[rank[self.index[x[inside]]] == rank[self.index[y[inside]]]]
            same[equal] += MODULUS << level
        return same + self._direct(a + same, b + same, MODULUS)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and from ``b`` on, which differ in every pair."""
        step = _STEP[a % MODULUS, b % MODULUS]
        same = self._direct(a, b, step)
        far = np.flatnonzero((same == step) & (np.maximum(a, b) + step < len(self.codes)))
        x, y = self.rank[self.index[(a + step)[far]]], self.rank[self.index[(b + step)[far]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        size = np.frexp(high - low)[1] - 1
        shared = np.zeros(len(far), np.int64)
        for level in np.unique(size):
            of = size == level
            shared[of] = np.minimum(self.table[level][low[of]], self.table[level][high[of] - (1 << int(level))])
        same[far] += shared
        return same


def _grid(begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, period and place of all pairs of neighbouring grid points in every text, a bounded number at a time."""
    lengths = ends - begins
    text = np.repeat(np.arange(len(lengths)), lengths // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(lengths // 2) - lengths // 2, lengths // 2) + 1
    points = (lengths[text] - 1) // period
    until = np.cumsum(points)
    at = 0
    while at < len(text):
        stop = max(at + 1, int(np.searchsorted(until, until[at] - points[at] + PAIRS_AT_ONCE, "right")))
        n = points[at:stop]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q, t = np.repeat(period[at:stop], n), np.repeat(text[at:stop], n)
        yield t, q, begins[t] + number * q
        at = stop


def find_runs(codes: np.ndarray, ends: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in texts of word codes laid end to end, by start and period."""
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    n, ahead, back, found = len(codes), None, None, []
    for text, period, place in _grid(begins, ends):
        equal = codes[place] == codes[place + period]
        text, period, place = text[equal], period[equal], place[equal]
        if not len(place):
            continue
        if ahead is None:
            ahead, back = CommonExtensions(codes), CommonExtensions(codes[::-1].copy())
        right = np.minimum(ahead(place, place + period), ends[text] - place - period)
        left = np.zeros(len(place), np.int64)
        inner = np.flatnonzero(place > begins[text])
        left[inner] = back(n - place[inner], n - place[inner] - period[inner])
        left = np.minimum(left, place - begins[text])
        long_enough = left + right + period >= np.maximum(min_length, 2 * period)
        found.append(np.stack([place - left, place + period + right, period])[:, long_enough])
    if not found:
        return tuple(np.zeros((3, 0), np.int64))
    start, end, period = np.concatenate(found, axis=1)
    # A run is found again at each grid point and with the multiples of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])]) if len(start) else np.zeros(0, bool)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """All runs of at least ``min_length`` words in every text, and each text with its runs cut down to one period.

    Takes ``doc_id`` and ``text``; words are what lies between ASCII white space. Returns ``doc_id``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``: the words that no run repeats,
    joined by single spaces. NULL and empty texts have no runs and collapse to an empty text; each repeated row is reported,
    and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, ends in text_chunks(batch.column(1)):
                words, starts = split_words(data, ends, BLANKS)
                codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                until = np.searchsorted(starts, ends)
                start, end, period = find_runs(codes, until, min_length)
                repeated = np.zeros(len(codes) + 1, np.int64)
                np.add.at(repeated, start + period, 1)
                np.add.at(repeated, end, -1)
                kept = np.cumsum(repeated[:-1]) == 0
                borders = np.concatenate([[0], until])
                left = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[borders].astype(np.int32),
                                                words.filter(pa.array(kept)))
                offset = borders[np.searchsorted(until, start, "right")]
                runs = pa.StructArray.from_arrays([pa.array(start - offset), pa.array(end - start), pa.array(period)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ends)),
                     pa.ListArray.from_arrays(np.searchsorted(start, borders).astype(np.int32), runs), pc.binary_join(left, " ")],
                    names=["doc_id", "runs", "collapsed"])
                row += len(ends)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def run_summary(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Per text the number of its runs, the longest run and digests of all runs and of the collapsed text.

    Of runs of one length the first is named, then the one with the smallest period. ``exponent_milli`` says how often the
    period fits into it, in thousandths, rounded down; texts without a run have NULL there.
    """
    found = periodic_runs(docs, min_length)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
