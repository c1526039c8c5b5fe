"""Whiten embeddings: centred, uncorrelated components of unit variance.

Spark gathers the covariance of the different vectors.  Its eigenvectors come
from a fast single-precision solver and are refined in extended precision with
matrix products alone (Ogita and Aishima's iteration).  Eigenvalues that lie too
close together for that iteration are separated by a small solve of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.storage import checkpoint_root

#: Entries become whole numbers: ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Entries beyond this have no exact whole number, and count as not finite.
LARGEST = 2.0**45


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors of a symmetric matrix, from rough eigenvectors.

    Every round corrects all vectors at once from the products X'X and X'AX.
    Where two eigenvalues differ by less than the remaining error, only the
    right angle between their vectors is restored; once nothing else is left to
    correct, each such cluster is turned to the axes of its own small matrix.
    Equal eigenvalues keep any basis of their space.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    a = (a + a.T) / 2  # rounding may have left the two halves unequal
    unit, size = np.eye(len(a), dtype=np.longdouble), np.abs(a).max(initial=0) * len(a)
    exact = 16 * np.finfo(np.longdouble).eps * len(a)
    best = np.inf
    for _ in range(rounds):
        gram, image = unit - x.T @ x, x.T @ (a @ x)
        image = (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(gram))
        error = exact * size + 2 * (np.linalg.norm((image - np.diag(values)).astype(float)) + size * np.linalg.norm(gram.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        step = np.where(apart, (image + values[None, :] * gram) / np.where(apart, gaps, 1), gram / 2)
        x = x + x @ step
        moved = np.abs(step).max(initial=0)
        if exact < moved < best / 2:
            best = moved
            continue
        order = np.argsort(-values, kind="stable")
        x = x[:, order]
        if not _separate(a, x, values[order], error, exact * size):
            break
        best = np.inf
    x = x + x @ (unit - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(axis=0))
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def _separate(a: np.ndarray, x: np.ndarray, values: np.ndarray, error: float, noise: float) -> bool:
    """Solve each cluster of close eigenvalues within its own space, in place; tells whether any vector turned."""
    edges = [0, *(np.flatnonzero(values[:-1] - values[1:] > error) + 1).tolist(), len(values)]
    turned = False
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        part = x[:, first:last]
        small = part.T @ (a @ part - values[first] * part)  # without their common part, the differences show
        scale = np.abs(small).max(initial=0)
        if last - first > 1 and np.abs(small - np.diag(np.diag(small))).max() > max(noise, 1e-13 * scale):
            _, turn = np.linalg.eigh((-small / scale).astype(float))
            x[:, first:last] = part @ turn.astype(np.longdouble)
            turned = True
    return turned


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, to double precision."""
    size = np.abs(covariance).max(initial=0)
    if not size:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    _, rough = np.linalg.eigh((covariance / size).astype(np.float32))
    return refine_eigenvectors(covariance, rough)


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, x) of the usable vectors, with ``x`` as whole numbers; others are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = pc.fill_null(lists.flatten(), float("nan")).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(batch)), sizes)
            fine = sizes > 0
            fine[row[~(np.abs(flat) < LARGEST)]] = False
            x = np.floor(SCALE * flat[fine[row]]).astype(np.int64) + SHIFT
            stops = np.concatenate([[0], np.cumsum(sizes[fine])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["id"].filter(pa.array(fine)), pa.ListArray.from_arrays(pa.array(stops), pa.array(x))], ["id", "x"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, x array<long>")


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``; the whole part is taken off first, so that no digits are lost."""
    return (x - sums // n) - (sums % n) / n


def _sums(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dimensions, np.int64)
        for batch in batches:
            n, total = n + len(batch), total + _matrix(batch["x"]).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions + 1)), pa.array(np.append(total, n))], ["at", "part"])

    parts = vectors.select("x").mapInArrow(run, "at long, part long")
    total = parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    found = [int(row["total"]) for row in sorted(total, key=lambda row: row["at"])]
    return found[-1], np.array(found[:-1])


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of the centred vectors along the given axes.

    Each task adds up one small matrix, and Spark adds up those.
    """
    width = axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            along = _centred(_matrix(batch["x"]), n, sums) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "part"])

    parts = vectors.select("x").mapInArrow(run, "at long, part double")
    total = parts.groupBy("at").agg(F.sum("part").alias("total")).toArrow().sort_by("at")
    return total["total"].to_numpy().reshape(width, width) / n


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``components`` strongest axes, scaled to unit variance.

    The axes are fitted to the different vectors, so copies don't pull them.
    One row per vector and component (from 1, strongest first): the id, ``n``
    (different vectors), ``deviation`` (squared distance from their mean times
    n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (share
    of the whole variance) and ``identity_error`` (how far the whitened fit
    vectors are from unit covariance, the same in all rows).

    Vectors that are null, empty, or hold nulls or non-finite numbers give no
    rows.  Of vectors of several lengths, the most frequent length counts (the
    greater of two as frequent).  Rows without an id, and rows that share one,
    are vectors of their own.  There are at most as many components as the
    vectors vary in; equal vectors alone have none.  Only matrices of vector
    length by vector length reach the Spark driver.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_root(spark)}/whitening-{uuid.uuid4().hex}"
    whole_numbers(vectors, id_col, vector_col).write.parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")
    schema = f"id {dict(numbers.dtypes)['id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = numbers.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    numbers = numbers.where(F.size("x") == length["size"])
    numbers.select("x").distinct().write.parquet(f"{folder}/fit")
    fit = spark.read.parquet(f"{folder}/fit")

    n, sums = _sums(fit, length["size"])
    covariance = _covariance(fit, n, sums, np.eye(length["size"]))
    values, axes = principal_axes(covariance)
    kept = min(components, int((values > values[0] * 1e-12).sum()))
    explained = values[:kept] / max(np.trace(covariance), np.finfo(float).tiny)
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    off = float(np.abs(_covariance(fit, n, sums, scaled) - np.eye(kept)).max()) if kept else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            centred = _centred(x, n, sums)
            fits = ((n * np.abs(centred).max(axis=1, initial=0)) ** 2 * x.shape[1]) < 2.0**62
            exact = ((n * (x - sums // n) - sums % n) ** 2).sum(axis=1)
            row, many = np.repeat(np.arange(len(x)), kept), len(x) * kept
            columns = [
                batch["id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(many, n)),
                pa.array(exact[row], mask=~fits[row]), pa.array((centred @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(many, off)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return numbers.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"))
