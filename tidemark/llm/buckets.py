"""Finding links among rows that share a bucket, without emitting pairs.

Rows are grouped by bucket.  A bucket over ``max_rows`` rows is split into blocks, and
every two blocks meet in one group, so no task holds more than two blocks of a bucket
however large it is.  A group emits a spanning forest of its links: enough for
connected components, and never more rows than it read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rows of a group, as one array for each column.
Group = dict[str, np.ndarray]
#: ``near(group)`` prepares a group and returns ``linked(i, others)``, which tells which
#: of the row positions ``others`` link to row ``i``.
Near = Callable[[Group], Callable[[int, np.ndarray], np.ndarray]]


def meeting_groups(rows: DataFrame, bucket: Sequence[str], node: str, max_rows: int) -> DataFrame:
    """Rows of all buckets with two rows or more, with the columns ``block_a`` and
    ``block_b`` that complete the bucket to a group of at most about ``2 * max_rows``."""
    sizes = rows.groupBy(*bucket).agg(F.count("*").alias("_size")).where("_size > 1")
    return in_blocks(rows.join(sizes, list(bucket)), node, max_rows)


def in_blocks(rows: DataFrame, node: str, max_rows: int) -> DataFrame:
    """The same for rows that have the size of their bucket as ``_size``."""
    blocks = F.ceil(F.col("_size") / max_rows).cast("int")
    own = F.pmod(F.xxhash64(node), F.col("_blocks")).cast("int")
    others = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_blocks") - 1), F.col("_own"))
    )
    return (
        rows.withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("block_a", F.least("_own", "_other"))
        .withColumn("block_b", F.greatest("_own", "_other"))
        .drop("_size", "_blocks", "_own", "_other")
    )


def sorted_groups(batches: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[Group]:
    """Cut sorted batches where a key changes; a group may span several batches."""
    held: list[Group] = []

    def whole() -> Group:
        return {name: np.concatenate([part[name] for part in held]) for name in held[0]} if len(held) > 1 else held[0]

    for batch in batches:
        if batch.empty:
            continue
        columns = {name: batch[name].to_numpy() for name in batch.columns}
        changes = np.zeros(len(batch), dtype=bool)
        for key in keys:
            changes[1:] |= columns[key][1:] != columns[key][:-1]
        if held and any(columns[key][0] != held[-1][key][-1] for key in keys):
            yield whole()
            held = []
        cuts = [0, *np.flatnonzero(changes).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            held.append({name: column[start:end] for name, column in columns.items()})
            if end < len(batch):
                yield whole()
                held = []
    if held:
        yield whole()


def spanning_links(nodes: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Link every row that can be reached from another to the smallest node it reaches."""
    order = np.argsort(nodes, kind="stable")
    waiting = order
    members: list = []
    roots: list = []
    while len(waiting) > 1:
        root, waiting = waiting[0], waiting[1:]
        frontier = [root]
        while frontier and len(waiting):
            hit = linked(frontier.pop(), waiting)
            if hit.any():
                found = waiting[hit]
                waiting = waiting[~hit]
                frontier.extend(found.tolist())
                members.extend(nodes[found].tolist())
                roots.extend([nodes[root]] * len(found))
    return members, roots


def bucket_links(
    rows: DataFrame, bucket: Sequence[str], node: str, near: Near, max_rows: int = 4096
) -> DataFrame:
    """Links ``(a, b)``, ``b`` the smaller node, that connect all rows of a bucket which
    ``near`` links directly or through others of the same group."""
    keys = [*bucket, "block_a", "block_b"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members: list = []
        roots: list = []
        for group in sorted_groups(batches, keys):
            found = spanning_links(group[node], near(group))
            members.extend(found[0])
            roots.extend(found[1])
            if len(members) >= 50_000:
                yield pd.DataFrame({"a": members, "b": roots})
                members, roots = [], []
        yield pd.DataFrame({"a": members, "b": roots}, dtype="int64")

    return (
        meeting_groups(rows, bucket, node, max_rows)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(links, "a long, b long")
        .where("a <> b")
        .distinct()
    )
