"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root


def _pull(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    With ``smaller_only`` the neighbours below the node and the node itself move,
    otherwise those above it; alternating the two leaves stars around each
    component's smallest node after a logarithmic number of rounds.
    """
    around = edges.select(F.col("a").alias("at"), F.col("b").alias("to"))
    if not smaller_only:
        around = around.union(edges.select("b", "a"))
    least = around.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
    moved = around.join(least, "at")
    if smaller_only:
        moved = moved.select(F.explode(F.array("to", "at")).alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.where("to > at").select(F.col("to").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, named after its smallest node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links of a
    node to itself do not matter.  Returns ``node, component``; nodes without links
    do not appear.  Every round is checkpointed, so the plan stays short and lost
    executors cost one round at most.
    """
    work_root(links.sparkSession)  # makes sure that a checkpoint folder is set
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = _pull(_pull(edges, smaller_only=False), smaller_only=True).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
