"""Link-graph solvers against direct solutions."""

import collections
import random

import numpy as np
import pytest

from sitelens.operators.graph import bfs_distances, page_rank


def random_graph(seed):
    """Three groups of random directed graphs, one with a node that has no out-links."""
    rng = random.Random(seed)
    nodes, edges = [], set()
    for g, n in (("a", 7), ("b", 12), ("c", 1)):
        names = [f"{g}{i}" for i in range(n)]
        nodes += [(v, g) for v in names]
        for u in names[:-1]:
            for v in rng.sample(names, min(3, n)):
                if u != v:
                    edges.add((u, v))
    return nodes, sorted(edges)


def dense_rank(nodes, edges, d):
    names = [v for v, _ in nodes]
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    out = collections.Counter(u for u, _ in edges)
    m = np.zeros((n, n))
    for u, v in edges:
        m[idx[v], idx[u]] = 1.0 / out[u]
    dangling = np.array([1.0 if out[v] == 0 else 0.0 for v in names])
    a = np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(names, r))


@pytest.mark.parametrize("seed,between,tol,rel", [(1, [], 1e-12, 1e-8), (2, [("a0", "b1")], 1e-6, 1e-4)])
def test_page_rank_matches_dense_solve(spark, seed, between, tol, rel):
    nodes, edges = random_graph(seed)
    edges = edges + between
    n_df = spark.createDataFrame([(v,) for v, _ in nodes], "node string")
    got = {r["node"]: r["rank"] for r in page_rank(spark, n_df, spark.createDataFrame(edges, "src string, dst string"), tol=tol).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert got == pytest.approx(dense_rank(nodes, edges, 0.85), rel=rel)


def loop_bfs(sources, edges):
    adj = collections.defaultdict(list)
    for u, v in edges:
        adj[u].append(v)
    dist = {s: 0 for s in sources}
    frontier = list(dist)
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    return dist


@pytest.mark.parametrize("seed", [3, 4])
def test_bfs_distances_match_a_loop(spark, seed):
    _nodes, edges = random_graph(seed)
    sources = ["a0", "b0", "b5"]
    found = bfs_distances(
        spark, spark.createDataFrame([(s,) for s in sources], "node string"), spark.createDataFrame(edges, "src string, dst string")
    )
    assert {r["node"]: r["dist"] for r in found.collect()} == loop_bfs(sources, edges)
