"""Near-duplicate vectors by a forest of random-projection trees.

Every tree cuts the vectors at the median of their projection on a random direction,
again and again; vectors close to a cut go to both sides.  Vectors that share a leaf of
any tree are compared exactly.  The upper part of the trees is fitted to a bounded sample
and deals the rows out over the cluster; each task goes on cutting its own rows until
leaves are small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buckets import meeting_groups, sorted_groups
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import distinct
from tidemark.llm.tables import saved


@dataclass(frozen=True)
class ForestPlan:
    """Size and spill of the forest.

    ``sample_rows`` bounds the vectors that the trees' upper part is fitted to; with more
    than ``sample_rows / 64 * rows_per_task`` vectors the tasks' groups grow beyond
    ``rows_per_task``, so raise it with the data.  ``spill`` is the width of the overlap at
    a cut, in standard deviations of the projected difference of a pair that is just
    similar enough.
    """

    trees: int = 5
    leaf_rows: int = 1024
    rows_per_task: int = 8192
    sample_rows: int = 20_000
    spill: float = 0.6
    seed: int = 7


class Cut:
    """One random cut: which vectors go left and which go right, some to both."""

    def __init__(self, vectors: np.ndarray, margin: float, random: np.random.Generator) -> None:
        direction = random.standard_normal(vectors.shape[1])
        self.direction = direction / np.linalg.norm(direction)
        self.margin = margin
        self.middle = float(np.median(vectors @ self.direction))
        self.left: Cut | None = None
        self.right: Cut | None = None

    def sides(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        along = vectors @ self.direction
        return np.flatnonzero(along <= self.middle + self.margin), np.flatnonzero(along > self.middle - self.margin)


def grow(sample: np.ndarray, share: float, margin: float, random: np.random.Generator) -> Cut | None:
    """Cut a sample until leaves hold at most ``share`` of it, or too few rows to go on."""

    def below(own: np.ndarray) -> Cut | None:
        if len(own) <= max(64, share * len(sample)):
            return None
        cut = Cut(own, margin, random)
        left, right = cut.sides(own)
        if max(len(left), len(right)) > 0.9 * len(own):
            return None
        cut.left, cut.right = below(own[left]), below(own[right])
        return cut

    return below(sample)


def leaves(tree: Cut | None, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The number of every leaf that vectors reach, and their rows."""
    waiting = [(tree, 1, np.arange(len(vectors)))]
    while waiting:
        cut, number, rows = waiting.pop()
        if cut is None:
            yield number, rows
            continue
        left, right = cut.sides(vectors[rows])
        waiting.append((cut.left, 2 * number, rows[left]))
        waiting.append((cut.right, 2 * number + 1, rows[right]))


def close_pairs(vectors: np.ndarray, least: float, leaf_rows: int, margin: float, random: np.random.Generator) -> np.ndarray:
    """Row pairs ``(i, j)``, ``i < j``, with a dot product of ``least`` or more."""
    found = [np.empty(0, dtype=np.int64)]
    local = grow(vectors, leaf_rows / max(1, len(vectors)), margin, random)
    for _, rows in leaves(local, vectors):
        rows = np.sort(rows)
        for start in range(0, len(rows), 512):
            own = rows[start : start + 512]
            one, other = np.nonzero(vectors[own] @ vectors[rows[start:]].T >= least)
            later = other > one
            found.append(own[one[later]] * len(vectors) + rows[start:][other[later]])
    pairs = distinct(np.concatenate(found))
    return np.stack([pairs // max(1, len(vectors)), pairs % max(1, len(vectors))], axis=1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(values: Iterable[np.ndarray]) -> np.ndarray:
    rows = np.stack(list(values)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def forest_links(distinct: DataFrame, length: int, least: float, plan: ForestPlan) -> DataFrame:
    """Links ``a, b`` between distinct vectors of one length, ``node, vector``."""
    spark = distinct.sparkSession
    total = distinct.count()
    # Few rows more than the sample leave the tasks, however many tasks there are.
    share = int(1_000_000 * min(1.0, (1.2 * plan.sample_rows + 1000) / max(1, total)))
    picked = distinct.where(F.pmod(F.xxhash64("node", F.lit("sample")), F.lit(1_000_000)) < share)
    picked = picked.orderBy(F.xxhash64("node"), "node").limit(plan.sample_rows).select("vector").toPandas()
    margin = plan.spill * np.sqrt(max(0.0, 2 - 2 * least) / length)
    random = np.random.default_rng(plan.seed)
    sample = _unit(picked["vector"]) if len(picked) else np.empty((0, length))
    share = plan.rows_per_task / max(1, total)
    forest = spark.sparkContext.broadcast([grow(sample, share, margin, random) for _ in range(plan.trees)])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            own = _unit(batch["vector"])
            for number, tree in enumerate(forest.value):
                for leaf, at in leaves(tree, own):
                    yield batch.iloc[at].assign(tree=number, leaf=leaf)

    keys = ["tree", "leaf", "block_a", "block_b"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, keys):
            own = _unit(group["vector"])
            nodes = group["node"]
            seed = np.random.default_rng([plan.seed, int(group["tree"][0])])
            pairs = nodes[close_pairs(own, least, plan.leaf_rows, margin, seed)]
            for start in range(0, len(pairs), 100_000):
                part = np.sort(pairs[start : start + 100_000], axis=1)
                yield pd.DataFrame({"a": part[:, 0], "b": part[:, 1]})

    dealt = distinct.select("node", "vector").mapInPandas(deal, "node long, vector array<double>, tree int, leaf long")
    meeting = meeting_groups(saved(dealt, "leaves"), ["tree", "leaf"], "node", 2 * plan.rows_per_task)
    found = meeting.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")
    return saved(found.distinct(), "vector_links")


def vector_groups(
    vectors: DataFrame,
    least: float = 0.95,
    plan: ForestPlan = ForestPlan(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Links and group of every vector: ``vec_id, n_links, component_id, kept``.

    Two vectors link when their cosine is ``least`` or more.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable by links
    and ``kept`` marks the vector that has it.  Vectors of different lengths never link; those
    that are null, empty or zero or hold null or non-finite components link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(_usable(F.col("vector")), F.col("vector")))
    distinct = saved(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vectors",
    )
    links = spark.createDataFrame([], "a long, b long")
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        links = links.union(forest_links(distinct.where(F.size("vector") == length), length, least, plan))

    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    copies = distinct.select(F.col("node").alias("other"), F.col("copies").alias("others"))
    linked = both.join(copies, "other").groupBy("node").agg(F.sum("others").alias("others"))
    classes = (
        distinct.join(linked, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "vector",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return rows.join(classes, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
