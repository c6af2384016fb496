"""Token counts per section of a document from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than training sees. Here the text is encoded once, each
token's character span is found from the tokens' byte lengths, and spans are joined with the sections. A token that
crosses a boundary is counted once, by the rule asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import Encoder, load_encoder
from ledgerline.session import ship_package

RULES = ("first", "middle", "last")


def token_spans(encoder: Encoder, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of every token; tokens that share one character all lie on it."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(encoder.widths[encoder.encode(text)])
    return character[np.concatenate([[0], ends[:-1]]).astype(int)] if len(ends) else ends, character[ends - 1]


def line_starts(text: str) -> np.ndarray:
    """Where the lines of a text start, a line feed being the last character of its line."""
    if text.isascii():
        codes = np.frombuffer(text.encode(), np.uint8)
    else:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = np.flatnonzero(codes == 10) + 1
    return np.concatenate([[0], starts[starts < len(codes)]]).astype(np.int64)


def count_section_tokens(docs: DataFrame, sections: str | None = None, rule: str = "first",
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each section of every row of ``docs`` (``doc_id``, ``text``).

    ``sections`` names an array column with the rising start of each section in characters; a section reaches to the next
    one, and what lies before the first is counted as section -1. Without it, or where it is NULL, sections are lines.
    A token that spans several sections goes to the one with its ``first``, ``middle`` or ``last`` character.
    Returns ``doc_id``, ``section``, ``start``, ``n_chars`` and ``n_tokens``, also for sections without a token. NULL and
    empty texts have one empty section; repeated rows are counted each, and other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_dir)
        for batch in batches:
            found = []
            for doc_id, text, given in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py() or ""
                starts = line_starts(text) if given is None else np.array(given, np.int64)
                numbers = np.arange(len(starts))
                if not len(starts) or starts[0] > 0:
                    starts, numbers = np.append(0, starts), np.arange(-1, len(starts))
                first, last = token_spans(encoder, text)
                at = {"first": first, "middle": (first + last) // 2, "last": last}[rule]
                tokens = np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(starts))
                found.append((np.full(len(starts), -1 if doc_id is None else doc_id), np.full(len(starts), doc_id is None),
                              numbers, starts, np.diff(starts, append=len(text)), tokens))
            if found:
                ids, missing, *rest = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.astype(np.int64), mask=missing), *[pa.array(c.astype(np.int64)) for c in rest]],
                    names=["doc_id", "section", "start", "n_chars", "n_tokens"])

    given = F.col(sections).cast("array<long>") if sections else F.lit(None).cast("array<long>")
    return (docs.select(F.col("doc_id").cast("long"), "text", given.alias("_sections"))
            .mapInArrow(count, "doc_id long, section long, start long, n_chars long, n_tokens long"))


def run_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per line of all documents."""
    return count_section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
