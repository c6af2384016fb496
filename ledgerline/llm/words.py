"""Split whole texts into words by a table of gap bytes, an Arrow batch at a time and without a Python object per word.

Gaps are ASCII bytes, so words are cut correctly in UTF-8, whose other characters use none of these bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(data: np.ndarray, ends: np.ndarray, gaps: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The words of texts laid end to end, and where each starts in ``data``.

    ``ends`` holds the end of every text; a word never reaches over it. With ``lower``, A-Z become a-z.
    """
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[ends < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    letters = data[inside]
    if lower:
        letters = _LOWER[letters]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), starts
