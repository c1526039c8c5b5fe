"""Link-graph algorithms as iterated DataFrame joins.

Both algorithms keep one row per node and one row per edge as DataFrames and
iterate joins and aggregations; lineage is cut with reliable checkpoints in
the session's checkpoint directory, so a lost executor recomputes at most a
few iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.storage import ensure_checkpoint_dir

CHECKPOINT_EVERY = 10


def _iterate_scores(nodes: DataFrame, edges: DataFrame, damping: float, tol: float) -> DataFrame:
    """Distributed fixed point of ``y = 1 + d * M y``: ``(node, y)``.

    One join and one aggregation per iteration.  Every ``CHECKPOINT_EVERY``
    iterations ``y`` is checkpointed and compared with the previous checkpoint;
    iteration stops once ``max|change| <= tol * max(y)`` or after the
    worst-case count from the contraction rate (``d**k < tol``).
    """
    iterations = max(1, math.ceil(math.log(tol) / math.log(damping)))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = (
        edges.join(out_deg, on="src")
        .select("src", "dst", (F.lit(damping) / F.col("_deg")).alias("w"))
        .repartition("src")
        .checkpoint(eager=True)
    )
    y = nodes.select("node", F.lit(1.0).alias("y")).checkpoint(eager=True)
    saved = y
    for i in range(1, iterations + 1):
        contrib = (
            weighted.join(y.withColumnRenamed("node", "src"), on="src")
            .groupBy("dst")
            .agg(F.sum(F.col("w") * F.col("y")).alias("_c"))
        )
        y = nodes.join(contrib.withColumnRenamed("dst", "node"), on="node", how="left").select(
            "node", (F.lit(1.0) + F.coalesce(F.col("_c"), F.lit(0.0))).alias("y")
        )
        if i % CHECKPOINT_EVERY == 0:
            y = y.checkpoint(eager=True)
            gap = y.join(saved.withColumnRenamed("y", "_prev"), on="node").agg(
                F.max(F.abs(F.col("y") - F.col("_prev"))).alias("change"), F.max("y").alias("top")
            ).first()
            saved = y
            if gap["change"] is None or gap["change"] <= tol * gap["top"]:
                break
    return y


def page_rank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``nodes(node)`` and ``edges(src, dst)`` (distinct, no self loops, both ends
    nodes).  Returns ``(node, rank)`` with ranks summing to 1: the unique
    solution of ``r = (1-d)/N + d * (M r + D/N)``, where ``D`` is the rank held
    by nodes without out-links.

    That solution is ``y / sum(y)`` with ``y = 1 + d * M y``, so the nodes
    without out-links need no sum of their own in every iteration.
    """
    ensure_checkpoint_dir(spark)
    scores = _iterate_scores(nodes.select("node"), edges, damping, tol).checkpoint(eager=True)
    total = scores.agg(F.sum("y").alias("t")).first()["t"]
    return scores.select("node", (F.col("y") / F.lit(total)).alias("rank"))


def bfs_distances(spark: SparkSession, sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Shortest hop count from the source nodes: ``(node, dist)`` for reached nodes.

    ``sources(node)``, ``edges(src, dst)``.  Each round joins the nodes found
    last with the edges and keeps those not seen before, until none is new.
    """
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").distinct().repartition("src").checkpoint(eager=True)
    frontier = sources.select("node").distinct().withColumn("dist", F.lit(0)).checkpoint(eager=True)
    visited = frontier
    while not frontier.isEmpty():
        found = frontier.join(edges, frontier["node"] == edges["src"]).select(
            F.col("dst").alias("node"), (F.col("dist") + 1).alias("dist")
        )
        frontier = found.filter(F.col("node").isNotNull()).distinct().join(
            visited.select("node"), on="node", how="left_anti"
        ).checkpoint(eager=True)
        visited = visited.unionByName(frontier).checkpoint(eager=True)
    return visited
