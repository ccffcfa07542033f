"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch holds the ``size`` smallest distinct shingle hashes, so the sketch of several
parts is made of their sketches alone.  Two sketches estimate the resemblance (Jaccard
similarity) of the texts and how much of one the other contains; one sketch estimates
how many distinct shingles a text has.  Texts with fewer shingles than ``size`` get
exact answers.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import distinct, shingle_hashes

SIZE = 128


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct hashes in ascending order."""
    if len(hashes) > 8 * size:
        few = distinct(np.partition(hashes, 4 * size)[: 4 * size])
        if len(few) >= size:
            return few[:size]
    return distinct(hashes)[:size]


def write(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode("ascii")


def read(sketch: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(sketch or ""), dtype=">u8").astype(np.uint64)


def resemblance(one: np.ndarray, other: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of distinct shingles of both texts that are in each; 1 for two
    texts without any."""
    both = distinct(np.concatenate((one, other)))
    if max(len(one), len(other)) >= size:
        both = both[:size]
    shared = np.isin(both, one, assume_unique=True) & np.isin(both, other, assume_unique=True)
    return float(shared.mean()) if len(both) else 1.0


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles of a text."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) / (float(sketch[-1]) / 2.0**64)


def containment(part: np.ndarray, whole: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the distinct shingles of ``part`` that ``whole`` has too."""
    likeness, own = resemblance(part, whole, size), distinct_shingles(part, size)
    if own == 0:
        return 1.0
    return min(1.0, likeness / (1 + likeness) * (own + distinct_shingles(whole, size)) / own)


def sketch(size: int = SIZE, words: int = 5) -> Callable[[Column], Column]:
    """A Column function ``text -> string``: the sketch, as base64 of 64-bit hashes.

    Case and white space do not count.  A text shorter than ``words`` is one shingle; a
    null text or one without words has an empty sketch.
    """

    @F.arrow_udf("string")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made = (write(smallest(shingle_hashes(text.as_py(), words), size)) for text in batch)
            yield pa.array(list(made), pa.string())

    return sketches


def compared_sketches(size: int = SIZE, words: int = 5) -> Callable[..., Column]:
    """A Column function ``(text, *others) -> struct<sketch, others>``: the sketch of a text and,
    for every other text in turn, its sketch and resemblance to the first.

    One step for all texts of a row, so a task needs one Python worker, not one for each.
    """
    found = pa.struct([("sketch", pa.string()), ("resemblance", pa.float64())])
    result = pa.struct([("sketch", pa.string()), ("others", pa.list_(found))])

    @F.arrow_udf("struct<sketch: string, others: array<struct<sketch: string, resemblance: double>>>")
    def compared(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            made = []
            for texts in zip(*columns):
                first, *rest = (smallest(shingle_hashes(text.as_py(), words), size) for text in texts)
                others = [{"sketch": write(other), "resemblance": resemblance(first, other, size)} for other in rest]
                made.append({"sketch": write(first), "others": others})
            yield pa.array(made, result)

    # Computed once, wherever its parts are used.
    return compared.asNondeterministic()


def _compared(measure: Callable[[np.ndarray, np.ndarray, int], float], size: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("double")
    def compared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ones, others in batches:
            pairs = zip(ones.to_pylist(), others.to_pylist())
            yield pa.array([measure(read(one), read(other), size) for one, other in pairs], pa.float64())

    return compared


def sketch_resemblance(size: int = SIZE) -> Callable[[Column, Column], Column]:
    """A Column function of two sketches of ``size``: their texts' resemblance."""
    return _compared(resemblance, size)


def sketch_containment(size: int = SIZE) -> Callable[[Column, Column], Column]:
    """A Column function ``(part, whole)`` of two sketches: how much of ``part`` is in ``whole``."""
    return _compared(containment, size)


def sketch_count(size: int = SIZE) -> Callable[[Column], Column]:
    """A Column function of a sketch: the estimated number of distinct shingles."""

    @F.arrow_udf("double")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([distinct_shingles(read(one), size) for one in batch.to_pylist()], pa.float64())

    return counts


def merged_sketches(rows: DataFrame, key: str, column: str, size: int = SIZE) -> DataFrame:
    """One sketch for all rows of each ``key``: ``key, column``.

    Every task first merges its own rows of a key, so that a key shared by most rows
    reaches its last task as one sketch for each task before.  A null key is a key.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = batch.groupby(key, dropna=False)[column].agg(
                lambda own: write(smallest(np.concatenate([read(one) for one in own]), size))
            )
            yield parts.reset_index()[[key, column]]

    chosen = rows.select(key, column)
    once = chosen.mapInPandas(merge, chosen.schema)
    return once.groupBy(key).applyInPandas(lambda group: next(merge(iter([group]))), chosen.schema)
