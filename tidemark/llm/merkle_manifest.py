"""A Merkle tree over all rows of a dataset, with a proof for every row.

Rows are leaves, ordered within groups.  Two neighbours at a time are hashed into their
parent until one node is left for each group, and the groups' nodes go on to one root in
the same way.

Trees are cut into aligned blocks of ``2 ** block_levels`` nodes, each built by one task.
The blocks' top nodes are the leaves of the next layer, so a tree of any size takes a few
layers.  A block's tree is persistent: changing a leaf copies only the nodes above it, and
all versions share the others.  A version's top node then continues through the layers above.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.buckets import sorted_groups
from tidemark.llm.tables import saved

BLOCK_LEVELS = 10
DIGEST = 64  # hexadecimal digits
LEFT, RIGHT, ALONE = "l", "r", "-"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode("ascii")).hexdigest()


class Node(NamedTuple):
    """A node that never changes; a leaf has no children, a lone node's parent only a left one."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def parent(left: Node, right: Node | None) -> Node:
    return Node(digest(left.digest, right.digest if right else ""), left, right)


def grown(digests: Sequence[str], levels: int) -> Node:
    """The tree over some leaves, ``levels`` high."""
    nodes = [Node(own) for own in digests]
    for _ in range(levels):
        nodes = [parent(nodes[at], nodes[at + 1] if at + 1 < len(nodes) else None) for at in range(0, len(nodes), 2)]
    return nodes[0]


def with_leaf(root: Node, levels: int, at: int, own: str) -> Node:
    """The version of a tree with another digest for leaf ``at``: only the nodes above that
    leaf are new."""
    if levels == 0:
        return Node(own)
    if at >> (levels - 1) & 1:
        return parent(root.left, with_leaf(root.right, levels - 1, at, own))
    return parent(with_leaf(root.left, levels - 1, at, own), root.right)


def proofs(root: Node, levels: int, sides: str = "", siblings: str = "") -> list[tuple[str, str]]:
    """For every leaf the sides and digests of the siblings on its way up, given those above
    ``root``."""
    row = [(root, sides, siblings)]
    for _ in range(levels):
        below = []
        for node, way, others in row:
            if node.right is None:
                below.append((node.left, ALONE + way, others))
            else:
                below.append((node.left, RIGHT + way, node.right.digest + others))
                below.append((node.right, LEFT + way, node.left.digest + others))
        row = below
    return [(way, others) for _, way, others in row]


def climbed(own: str, sides: str, siblings: str) -> str:
    """The root that a node leads to, given its siblings from the bottom up."""
    at = 0
    for side in sides:
        if side == ALONE:
            own = digest(own)
        else:
            other = siblings[at : at + DIGEST]
            own = digest(other, own) if side == LEFT else digest(own, other)
            at += DIGEST
    return own


def _levels(size: int, most: int) -> int:
    """How far the nodes of a tree with ``size`` nodes are joined within one layer."""
    return min(most, (int(size) - 1).bit_length())


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``place``, a row's place in its tree from 0, and ``size``, the tree's rows.

    Rows are sorted over the whole cluster; only one count for each tree and partition is
    added up, so a tree that holds most rows is spread like any other.
    """
    spread = rows.withColumn("tie", F.monotonically_increasing_id())
    keys = [tree, *order, "tie"]
    placed = spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
    placed = saved(placed.withColumn("at", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        tree,
        "part",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy(tree)).alias("size"),
    )
    return placed.join(runs, [tree, "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def next_layer(nodes: DataFrame, most: int = BLOCK_LEVELS) -> DataFrame:
    """The top node of every block, as ``tree, place, size, digest``."""

    def tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for group in sorted_groups(batches, ["tree", "block"]):
            size = int(group["size"][0])
            top = grown(group["digest"], _levels(size, most))
            rows.append((group["tree"][0], group["block"][0], -(-size >> most), top.digest))
        yield pd.DataFrame(rows, columns=["tree", "place", "size", "digest"])

    blocks = _by_block(nodes.select("tree", "place", "size", "digest", F.shiftright("place", most).alias("block")))
    return saved(blocks.mapInPandas(tops, "tree string, place long, size long, digest string"), "layer")


def layers(nodes: DataFrame, most: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Some nodes and the layers above them, the last with one node for each tree."""
    found = [nodes, next_layer(nodes, most)]
    while (found[-1].agg(F.max("size")).first()[0] or 1) > 1:
        found.append(next_layer(found[-1], most))
    return found


def _descend(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """Add the proofs of nodes, and where their claimed digests lead, given the proofs of the
    layer above.  ``claimed_root`` is null where the claimed digest is the node's own."""
    above = above.select(
        "tree", F.col("place").alias("block"), "top", F.col("sides").alias("up"), F.col("siblings").alias("beside")
    )
    names = ["tree", "place", "key", "digest", "top", "sides", "siblings", "claimed_root"]

    def down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["tree", "block"]):
            levels, up, beside = _levels(group["size"][0], most), group["up"][0], group["beside"][0]
            root = grown(group["digest"], levels)
            sides, siblings = zip(*proofs(root, levels, up, beside))
            claimed = [
                None if claim == own else climbed(with_leaf(root, levels, at, claim).digest, up, beside)
                for at, (own, claim) in enumerate(zip(group["digest"], group["claimed"]))
            ]
            columns = (*(group[name] for name in names[:5]), sides, siblings, claimed)
            yield pd.DataFrame(dict(zip(names, columns)))

    blocks = nodes.withColumn("block", F.shiftright("place", most)).join(above, ["tree", "block"])
    return _by_block(blocks).mapInPandas(down, ", ".join(f"{name} {'long' if name == 'place' else 'string'}" for name in names))


def _proved(found: list[DataFrame], most: int) -> DataFrame:
    """The lowest of some layers with its proofs, given those of the highest."""
    proved = found[-1]
    for nodes in reversed(found[1:-1]):
        proved = _descend(nodes.withColumns({"key": F.lit(""), "claimed": F.col("digest")}), proved, most)
    return _descend(found[0], proved, most)


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of some values, each with its length in bytes, so that no two rows read alike."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def merkle_manifest(
    rows: DataFrame,
    own: Column,
    claimed: Column | None = None,
    key: str = "doc_id",
    group: str = "lang",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The leaf and proof of every row, and the root that a later claim about it leads to.

    ``own`` is a row's digest when the manifest is made, ``claimed`` the digest to check
    against it (by default the same).  Leaves ascend by ``key`` in each ``group``, null
    first; rows that share a key are ordered by digest.  Groups ascend bytewise, null first.

    Returns ``key`` (under its own name), ``leaf``, ``subroot`` (the group's top node),
    ``root``, ``sides`` and ``siblings`` (the proof: one sign for each level from the leaf up,
    and the digests of the siblings there in one text) and ``claimed_root``, which is
    ``root`` where the claim is true.  A table without rows gives none.
    """
    # A null group's name sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    claimed = own if claimed is None else claimed
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), own.alias("digest"), claimed.alias("claimed"))
    leaves = numbered(leaves, "tree", ["key", "digest", "claimed"]).withColumn("key", F.col("key").cast("string"))
    lower = layers(leaves, block_levels)
    groups = lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("digest").alias("claimed"))
    upper = layers(saved(numbered(groups, "tree", ["key"]), "groups"), block_levels)
    top = upper[-1].first()
    root = F.lit(top["digest"] if top else None)
    upper[-1] = upper[-1].select("tree", "place", root.alias("top"), F.lit("").alias("sides"), F.lit("").alias("siblings"))
    lower[-1] = saved(
        _proved(upper, block_levels).select(
            F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "sides", "siblings"
        ),
        "subroots",
    )
    return _proved(lower, block_levels).select(
        F.col("key").cast(rows.schema[key].dataType).alias(key),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        root.alias("root"),
        "sides",
        "siblings",
        F.coalesce("claimed_root", root).alias("claimed_root"),
    )
