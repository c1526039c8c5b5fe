"""Connected components of link tables, on the cluster and within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.storage import ensure_checkpoint_dir


def union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[k]`` and ``b[k]``; a set's root is its smallest member."""
    while len(a):
        a, b = roots(parents, a), roots(parents, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))


def roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parents[nodes]
    while (found != (above := parents[found])).any():
        found = above
    return found


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with a link, from links (a, b).

    A component is named by its smallest node.  Every node is tied to its
    smallest neighbour in alternating directions until only stars are left,
    which takes few rounds even for long chains.  Minima are taken before the
    shuffle, and joins on a node with many links can be split.  Each round is
    written to the checkpoint folder, so lost executors cost one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state, before = _state(edges), None
    while state != before:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        edges = down.union(least).distinct().checkpoint()
        state, before = _state(edges), state
    return edges.select(a.alias("node"), b.alias("component")).union(edges.select(b, b).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
