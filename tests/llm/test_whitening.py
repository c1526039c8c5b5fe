import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import whitening


def spectrum(values, seed=3):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (basis * np.array(values)) @ basis.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 50, 40), [5.0] * 6 + [1.0] * 6, [3 + 1e-9 * k for k in range(8)] + [1, 0.5], [1 + 1e-6, 1, 1 - 1e-6, 1e-8, 1e-12, 0],
        [7.0], [2.0, 2.0], 10.0 ** -np.arange(12), [1e9 + 1, 1e9, 1e-3],
    ],
)
def test_refined_eigenvectors_are_exact_also_in_clusters(values):
    matrix = spectrum(values)
    found, vectors = whitening.principal_axes(matrix)
    size, n = np.abs(matrix).max(), len(values)
    assert np.all(np.diff(found) <= 0)
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-15 * max(4, n)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * size * max(4, n)
    exact, axes = np.linalg.eigh(matrix)
    assert np.allclose(found, exact[::-1], rtol=0, atol=1e-14 * size * n)
    gaps = np.abs(np.subtract.outer(found, found)) + np.eye(n) * size
    alone = gaps.min(axis=1) > 1e-3 * size
    assert np.allclose(np.abs((vectors * axes[:, ::-1]).sum(axis=0))[alone], 1, atol=1e-12)


def test_close_eigenvalues_are_separated_better_than_by_one_solve():
    matrix = np.diag([1.0, 1 + 1e-10, 1 + 2e-10, 0.25])
    turn = spectrum([1.0, 2, 3, 4])
    _, basis = np.linalg.eigh(turn)
    found, vectors = whitening.refine_eigenvectors(matrix, basis.astype(np.float32)[:, ::-1])
    assert np.allclose(np.abs(vectors), np.eye(4)[:, [2, 1, 0, 3]], atol=1e-7)
    assert np.allclose(found, [1 + 2e-10, 1 + 1e-10, 1, 0.25], rtol=1e-15)


def expected(vectors, components):
    """The same by plain loops and one double-precision solve."""
    rows = {k: v for k, v in vectors if v and all(e is not None and math.isfinite(e) for e in v)}
    most = max(collections.Counter(map(len, rows.values())).items(), key=lambda item: (item[1], item[0]))[0]
    numbers = {k: tuple(math.floor(64 * e) + 1_000_000 for e in v) for k, v in rows.items() if len(v) == most}
    fit = sorted(set(numbers.values()))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array(fit) - np.array(sums) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    out = {}
    for key, x in numbers.items():
        for k in range(min(components, most)):
            along = float((np.array(x) - np.array(sums) / n) @ axes[:, k] / math.sqrt(values[k]))
            out[key, k + 1] = (n, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True)), along, values[k] / np.trace(covariance))
    return out


def test_whitened_vectors_match_a_plain_solve(spark):
    rng = np.random.default_rng(8)
    mixed = rng.normal(size=(400, 9)) * np.array([9, 7, 5, 4, 3, 2, 1.5, 1, 0.5]) @ np.linalg.qr(rng.normal(size=(9, 9)))[0]
    vectors = [v.tolist() for v in mixed] + [mixed[0].tolist()] * 300
    vectors += [None, [], [None] * 9, [1.0] * 8 + [None], [1.0] * 8 + [float("nan")], [float("-inf")] + [1.0] * 8, [1.0, 2.0]]
    table = list(enumerate(vectors))
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>").withColumns({"n": F.lit("x"), "id": F.lit(1), "x": F.lit(2)})
    found = {(r.vec_id, r.component): r for r in whitening.whiten(frame.repartition(5), components=6).collect()}
    wanted = expected(table, 6)
    assert found.keys() == wanted.keys()
    signs = {k: np.sign(found[0, k].whitened * wanted[0, k][2]) for k in range(1, 7)}
    for key, (n, deviation, along, explained) in wanted.items():
        row = found[key]
        assert (row.n, row.deviation) == (n, deviation) and row.identity_error < 1e-9
        assert math.isclose(row.whitened, signs[key[1]] * along, abs_tol=1e-9) and math.isclose(row.explained, explained, rel_tol=1e-9)


def test_whitening_of_odd_tables(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [None])], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, kind)).count() == 0  # equal vectors vary in nothing
    line = whitening.whiten(spark.createDataFrame([(None, [0.0, 0.0]), (None, [1.0, 1.0]), (2, [1.0, 1.0])], kind)).collect()
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9)) for r in line) == [(0, 1, 1.0), (0, 1, 1.0), (2, 1, 1.0)]
    huge = whitening.whiten(spark.createDataFrame([(1, [1e12]), (2, [-1e12]), (3, [0.0])], kind)).collect()
    assert {r.deviation for r in huge} == {None, 0} or all(r.deviation is None or r.deviation >= 0 for r in huge)
