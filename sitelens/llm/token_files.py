"""Count the documents and tokens of flat token files that have no index.

A token file is a plain sequence of fixed-width ids in which an end id closes
each document.  Blocks of the files are searched independently; a prefix scan
over the blocks then tells each one where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens read at once, and blocks that are summed up together in the scan.
BLOCK, SPAN = 1 << 22, 1024


def open_filesystem(uri: str):
    """A file system and the path on it, for any store that Arrow knows."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri("file:///" + uri[5:].lstrip("/") if uri.startswith("file:") else uri)


def _ends(batches: Iterator[pa.RecordBatch], end: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Per block: the documents that end in it; the start of the first is not known yet."""
    width = np.dtype(kind).itemsize
    for batch in batches:
        for row in batch.to_pylist():
            system, path = open_filesystem(row["path"])
            first = row["block"] * BLOCK
            with system.open_input_file(path) as file:
                ids = np.frombuffer(file.read_at(min(BLOCK, row["tokens"] - first) * width, first * width), kind)
            stops = np.flatnonzero(ids == end) + first
            last = int(stops[-1]) + 1 if len(stops) else None
            if first + len(ids) == row["tokens"] and ids[-1] != end:
                stops = np.append(stops, row["tokens"])  # the file breaks off within a document
            documents = [{"start": a, "stop": b} for a, b in zip([None, *(stops[:-1] + 1).tolist()], stops.tolist(), strict=False)]
            yield pa.RecordBatch.from_pylist(
                [{"path": row["path"], "block": row["block"], "next": last, "many": len(stops), "documents": documents}],
                pa.schema([("path", pa.string()), ("block", pa.int64()), ("next", pa.int64()), ("many", pa.int64()), ("documents", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]),
            )


def count_tokens(spark: SparkSession, folder: str, end: int, kind: str = "<u2") -> DataFrame:
    """Rows (path, document, start, n_tokens) for every document of all files in a folder.

    Documents are numbered from 0 within their file, positions count ids, and
    the end id itself is not counted.  Two end ids in a row enclose an empty
    document; ids after the last end id are one more document.  Empty files
    have none.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.expr(f"length div {width}").alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(tokens - 1) div {BLOCK}"))).alias("block"))
    schema = "path string, block long, next long, many long, documents array<struct<start:long,stop:long>>"
    searched = blocks.repartition("path", "block").mapInArrow(lambda batches: _ends(batches, end, kind), schema).withColumn("span", F.expr(f"block div {SPAN}")).persist()

    def before(window) -> list:
        return [F.max("next").over(window).alias("next"), F.coalesce(F.sum("many").over(window), F.lit(0)).alias("many")]

    earlier = (Window.unboundedPreceding, -1)
    spans = searched.groupBy("path", "span").agg(F.max("next").alias("next"), F.sum("many").alias("many"))
    spans = spans.select("path", "span", F.struct(*before(Window.partitionBy("path").orderBy("span").rowsBetween(*earlier))).alias("spans"))
    within = searched.select("path", "span", "documents", F.struct(*before(Window.partitionBy("path", "span").orderBy("block").rowsBetween(*earlier))).alias("blocks"))
    placed = within.join(spans, ["path", "span"]).select(
        "path", F.coalesce("blocks.next", "spans.next", F.lit(0)).alias("next"), (F.col("blocks.many") + F.col("spans.many")).alias("many"), F.posexplode("documents").alias("at", "found")
    )
    start = F.coalesce("found.start", "next")
    return placed.select("path", (F.col("many") + F.col("at")).alias("document"), start.alias("start"), (F.col("found.stop") - start).alias("n_tokens"))
