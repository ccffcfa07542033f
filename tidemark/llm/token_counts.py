"""Token counts of the sections of a document, from one encoding of the whole document.

Counting each section on its own would miscount tokens at section borders.  Here the
document is encoded once, every token is mapped to the characters it covers, and the
tokens are joined to the sections by these spans.  A token that crosses a border goes
to the section holding one character of it, which ``deciding`` names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe_files import SPLIT_PATTERN, read_ranks
from tidemark.llm.workers import ship_file

DECIDING = ("first", "middle", "last")


class SpanEncoder:
    """Encodes texts and tells which characters each token covers."""

    def __init__(self, content: bytes) -> None:
        ranks = read_ranks(content)
        self.encoding = tiktoken.Encoding(
            "sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First and last character of every token; a token may hold part of one."""
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        ends = np.cumsum(self.widths[ids])
        data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[ends - self.widths[ids]], character[ends - 1]


def tokens_by_section(
    first: np.ndarray, last: np.ndarray, lengths: np.ndarray, deciding: str = "first"
) -> np.ndarray:
    """Join token spans to consecutive sections and count the tokens of each."""
    at = {"first": first, "middle": (first + last) // 2, "last": last}[deciding]
    section = np.searchsorted(np.cumsum(lengths), at, side="right")
    return np.bincount(np.minimum(section, len(lengths) - 1), minlength=len(lengths))


def section_token_counter(
    spark: SparkSession, rank_file: str, deciding: str = "first"
) -> Callable[[Column, Column], Column]:
    """A Column function ``(text, lengths) -> array<int>``: the tokens of every section.

    ``lengths`` is an array with the number of characters of each of the consecutive
    sections that make up the text; characters beyond their sum belong to the last
    one.  The counts of a text add up to the tokens of the whole text.  A null or empty
    text has zero tokens in every section; null or empty ``lengths`` give an empty array.
    """
    if deciding not in DECIDING:
        raise ValueError(f"deciding must be one of {DECIDING}, not {deciding!r}")
    encoder = ship_file(spark, rank_file, SpanEncoder)

    @F.arrow_udf("array<int>")
    def counts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sections in batches:
            rows = []
            for text, lengths in zip(texts, sections):
                text, lengths = text.as_py(), lengths.values
                size = 0 if lengths is None else len(lengths)
                if text and size:
                    spans = encoder.get().spans(text)
                    rows.append(tokens_by_section(*spans, lengths.to_numpy(), deciding))
                else:
                    rows.append(np.zeros(size, dtype=np.int64))
            ends = np.cumsum([0, *map(len, rows)])
            values = np.concatenate(rows) if rows else np.empty(0)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    return counts


def line_lengths(text: Column) -> Column:
    """Lengths of the lines of a text, each with the line break that ends it; the last has none."""
    return F.transform(F.split(text, "(?<=\n)", -1), F.length)
