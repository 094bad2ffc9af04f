"""Connected components of a large graph, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotpack.llm.common import cut_lineage


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them (or to the node itself)."""
    if larger_only:
        near = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = near.join(smallest, "a")
    if larger_only:
        linked = linked.where("b > a").select("b", "m")
    else:
        linked = linked.select("b", "m").union(smallest)
    return linked.toDF("a", "b").where("a <> b").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` edges; a component is its smallest node.

    Alternates two steps that link neighbours to ever smaller nodes until each
    component is a star.  The number of rounds grows with the logarithm of the
    longest path.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    mark = None
    for _ in range(max_rounds):
        edges = cut_lineage(_to_smallest(_to_smallest(edges, True), False))
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == mark:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(stars.select("component", "component").distinct())
        mark = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
