"""PageRank over a weighted edge list, iterated as DataFrame joins.

Each step is one join of the current ranks to the edge table and one
aggregation by target node.  Edges are aggregated once (one row per node pair,
so a hot pair is one row), and the ranks are checkpointed to the session's
checkpoint folder every few steps, which keeps lineage short and lets a lost
executor cost only those steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from slotpack.sources.catalog import checkpoint_root


def weighted_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Edge weights: number of rows per (src, dst), rows with a NULL end dropped."""
    return (df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
              .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
              .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000, checkpoint_every: int = 10,
             node_col: str = "node") -> DataFrame:
    """Stationary PageRank of a weighted directed graph, by the power method.

    rank(v) = (1 - d) / N + d * (sum_u rank(u) * w(u, v) / out(u) + dangling / N),
    iterated from 1/N.  The ranks are kept as y + c: y(v) is the flow into
    v along edges and c the uniform share (teleport plus dangling mass),
    which is (1 - sum(y)) / N because ranks sum to 1.  sum(y) is observed
    while y is materialised, so each step is one job.  Steps stop when an
    upper bound of the L1 change falls below ``tol``.  Returns (node,
    rank) with ranks summing to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = edges.cache()
    nodes = (edges.select(F.col("src").alias("node"))
                  .union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias(node_col), F.lit(0.0).alias("rank"))
    # Normalised edges plus one self row per node: one join of y to this
    # table yields each node's incoming flow and its previous y, so every
    # step refers to the previous vector once.
    flow = (edges.join(out_w, "src")
                 .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"),
                         F.lit(False).alias("self"))
                 .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                           F.lit(0.0).alias("p"), F.lit(True).alias("self"))))
    flow = flow.checkpoint()
    edges.unpersist()
    y = nodes.select("node", F.lit(0.0).alias("y")).cache()
    c = 1.0 / n
    for step in range(1, max_iter + 1):
        prev = y
        moved = (flow.join(y.select(F.col("node").alias("src"), "y"), "src")
                     .groupBy(F.col("dst").alias("node"))
                     .agg(F.sum(F.col("p") * (F.col("y") + F.lit(c))).alias("f"),
                          F.max(F.when(F.col("self"), F.col("y"))).alias("y_prev"))
                     .select("node", (F.lit(damping) * F.col("f")).alias("y"), "y_prev"))
        obs = Observation(f"pagerank-{step}")
        y = (moved.observe(obs, F.sum("y").alias("total"),
                           F.sum(F.abs(F.col("y") - F.col("y_prev"))).alias("moved"))
                  .drop("y_prev"))
        y = y.checkpoint(eager=True) if step % checkpoint_every == 0 else y.cache()
        if step % checkpoint_every:
            y.count()
        prev.unpersist()
        stats = obs.get
        c_next = (1.0 - stats["total"]) / n
        bound = stats["moved"] + n * abs(c_next - c)
        c = c_next
        if bound < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iter} steps")
    return y.select(F.col("node").alias(node_col), (F.col("y") + F.lit(c)).alias("rank"))
