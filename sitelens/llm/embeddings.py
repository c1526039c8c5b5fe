"""Near-duplicate embeddings through Euclidean p-stable hashing.

Unit vectors are projected on random directions, and the quantised projections
form one bucket per table.  Vectors that share a bucket are compared exactly.
At the default settings a pair at the threshold is found with a probability of
about 0.95, and closer pairs almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.components import connected_components, roots, union
from sitelens.llm.groups import whole_groups
from sitelens.llm.words import mix

TABLES, PROJECTIONS, WIDTH = 32, 18, 2.0
#: A larger bucket is cut into chunks of about this size, which are compared pair by pair.
CHUNK = 500


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # very long vectors would overflow when squared
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _signed(vectors: DataFrame, tables: int, projections: int, width: float) -> DataFrame:
    """Add ``buckets``: one hash per table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                random = np.random.default_rng(size)
                directions, shifts = random.normal(size=(int(size), tables * projections)), random.uniform(0, width, tables * projections)
                cells = np.floor((_unit(part["vector"]) @ directions + shifts) / width).astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
                keys = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(size) * np.uint64(1000), cells.shape[:2]).copy()
                for k in range(projections):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * tables), pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([part["id"], part["copies"], part["vector"], lists], ["id", "copies", "vector", "buckets"])

    return vectors.select("id", "copies", "vector").mapInArrow(run, "id long, copies long, vector array<double>, buckets array<long>")


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Per vector and cell: the number of vectors linked to it, and a root that it is tied to."""
    for table, offsets in whole_groups(batches, "cell"):
        table = table.take(pa.array(np.arange(len(table)))).combine_chunks().to_batches()[0]
        ends = np.repeat(offsets[1:], np.diff(offsets))
        ids, copies, chunk, bucket = (table[c].to_numpy(zero_copy_only=False) for c in ("id", "copies", "chunk", "bucket"))
        crossing = table["crossing"].to_numpy(zero_copy_only=False)
        units, buckets = _unit(table["vector"]), table["buckets"].flatten().to_numpy().reshape(len(table), -1)
        links, parents = np.zeros(len(table), np.int64), np.arange(len(table))
        left, lag = np.arange(len(table)), 1
        while len(left := left[left + lag < ends[left]]):
            right = left + lag
            near = np.einsum("ij,ij->i", units[left], units[right]) >= least
            near &= ~crossing[left] | (chunk[left] != chunk[right])
            a, b = left[near], right[near]
            common = buckets[a] == buckets[b]
            first = buckets[a, common.argmax(axis=1)] == bucket[a]  # a pair counts in the first table that it shares
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            union(parents, a, b)
            lag += 1
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[roots(parents, linked)])], ["id", "links", "root"])


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> DataFrame:
    """One row per id: ``n_links`` (other vectors with a cosine of ``least`` or more) and ``component_id``.

    Equal vectors are compared as one, weighted by their number.  Vectors that
    are null, zero, or hold nulls or non-finite numbers link with nothing, nor
    do vectors of different length.  Rows that share an id are one vector, the
    greatest counts; rows without an id come back as one row without links or
    component.
    """
    rows = vectors.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(vector_col).cast("array<double>")).alias("vector"))
    usable = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    classes = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    signed = _signed(classes.withColumnRenamed("first", "id"), tables, projections, width).persist()

    keys = signed.select("id", F.explode("buckets").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    members = keys.join(shared, "bucket").withColumns({"chunks": chunks, "chunk": F.pmod(F.xxhash64("id"), chunks).cast("int")})
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "id", "bucket", "chunk", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"), (F.col("chunk") != F.col("other")).alias("crossing")
    )
    # In the cell of two different chunks, both sides are crossing; their inner pairs belong to other cells.
    filled = cells.join(signed, "id").repartition("cell").sortWithinPartitions("cell", "id")
    found = filled.mapInArrow(lambda batches: _compare(batches, least), "id long, links long, root long").persist()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.join(links, classes["first"] == links["id"], "left").drop("id").join(components, F.col("first") == F.col("node"), "left")
    of_class = named.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    result = rows.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector"))).join(of_class, "vector", "left")
    return result.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings; the first vector of each group is kept."""
    linked = link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
