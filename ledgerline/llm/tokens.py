"""Byte-level BPE encoding inside Spark tasks.

The vocabulary is read from ``<folder>/byte_bpe_50k.tiktoken``, the rank form of ``byte_bpe_50k.json``, which gives
the same ids several times faster. The added tokens, such as ``<|endoftext|>``, stand only in the latter; where a text
contains one literally, it is a single token.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
# Contractions, letters, digits, other signs and white space, with at most one space before a word.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class Encoder:
    """Encodes texts to arrays of token ids; ``widths`` holds each token's length in bytes."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        tokens = ranks | {content.encode(): number for content, number in added.items()}
        self.widths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.widths[list(tokens.values())] = [len(token) for token in tokens]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), np.uint32)


@lru_cache(maxsize=2)
def load_encoder(folder: str | None = None) -> Encoder:
    """The encoder of a vocabulary folder, loaded once per Python worker; the default is ``$TOKENIZER_DIR`` there."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"])
