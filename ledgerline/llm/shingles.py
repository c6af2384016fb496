"""Word shingles of whole texts as sorted 64-bit hashes, computed on an Arrow batch at a time.

Words are runs of bytes other than the ASCII white space 09-0D and 20, with A-Z lower-cased. A document's set
holds its distinct shingles of ``width`` words; a text with fewer words gives one shingle of all its words, and
a text without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BYTE_VALUE[SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer, so that close inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, _BASE, np.uint64)]))
    return _POWERS


def word_hashes(data: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts laid end to end, and how many words precede each text's end."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    doc_starts = doc_ends[:-1][doc_ends[:-1] < len(data)]
    first[doc_starts] = inside[doc_starts]
    starts = np.flatnonzero(first).astype(np.int32 if len(data) < 2**31 else np.int64)
    words_before = np.searchsorted(starts, doc_ends)
    if not len(starts):
        return np.zeros(0, np.uint64), words_before
    lengths = np.diff(starts, append=starts.dtype.type(len(data)))
    place = np.arange(starts[0], len(data), dtype=starts.dtype) - np.repeat(starts, lengths)
    values = _BYTE_VALUE[data[starts[0]:]]
    values *= _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), words_before


def shingle_hashes(words: np.ndarray, words_before: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text the hashes of its runs of ``width`` words, in order; ``words_before`` as from ``word_hashes``."""
    total = np.full(max(0, len(words) - width + 1), np.uint64(width))
    for k in range(width):
        total = (total ^ words[k:k + len(total)]) * _BASE
        total ^= total >> np.uint64(29)
    total = mix(total)
    begin = 0
    for end in words_before:
        if end - begin >= width:
            yield total[begin:end - width + 1]
        elif end > begin:
            whole = np.full(1, np.uint64(end - begin))
            for word in words[begin:end]:
                whole = mix((whole ^ word) * _BASE)
            yield whole
        else:
            yield words[:0]
        begin = end


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    keep = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a batch of texts, several texts at a time, with the end of each; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield data[offsets[at]:offsets[stop]], offsets[at + 1:stop + 1] - offsets[at]
        at = stop


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text of a batch, its sorted distinct shingle hashes."""
    for data, ends in text_chunks(texts):
        for hashes in shingle_hashes(*word_hashes(data, ends), width):
            yield _distinct(hashes)
