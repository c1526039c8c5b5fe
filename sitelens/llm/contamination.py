"""Find benchmark text in training documents by winnowing.

Of every ten consecutive words, the smallest of the six five-word hashes in
them is kept as a fingerprint, so two texts that share ten words share a
fingerprint.  Fingerprints of documents and benchmark items are joined, and
each hit is extended word by word to the full shared run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.bitsets import bit_set, may_hold
from sitelens.llm.words import ALPHANUMERIC, distinct, gram_hashes, gram_starts, small_batches, word_hashes

#: Words in a shared run that count as contamination, and words in a fingerprint.
SPAN, GRAM = 10, 5

_SHORT = np.uint64(0x5851F42D4C957F2D)
_AROUND = SPAN - GRAM  # words on either side of a fingerprint within reach of one window
_HIT = "array<struct<gram:long,at:int,size:int,around:array<long>>>"


def _fingerprints(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the smallest gram in each window; equal windows keep the same one."""
    grams = gram_hashes(words, GRAM)
    starts, _ = gram_starts(offsets, SPAN)
    if not len(starts):
        return starts, grams[:0]
    best, at = grams[starts], starts
    for k in range(1, SPAN - GRAM + 1):
        other = grams[starts + k]
        at = np.where(other <= best, starts + k, at)
        best = np.minimum(best, other)
    at = distinct(at)
    return at, grams[at]


def _hits(words: np.ndarray, offsets: np.ndarray, short: list[int], wanted: Callable[[np.ndarray], np.ndarray]) -> pa.ListArray:
    """Per text: its wanted fingerprints with the words around them, and wanted short texts as a whole."""
    at, grams = _fingerprints(words, offsets)
    kept = wanted(grams)
    at, grams = at[kept], grams[kept]
    texts = np.searchsorted(offsets, at, "right") - 1
    near = at[:, None] + np.arange(-_AROUND, GRAM + _AROUND)
    inside = (near >= offsets[texts][:, None]) & (near < offsets[texts + 1][:, None])
    around = np.where(inside, words[np.where(inside, near, 0)] if len(words) else 0, 0).astype(np.uint64)
    found = [(texts, grams, at, np.full(len(at), GRAM), around)]
    for size in short:
        at, texts = gram_starts(offsets, size)
        grams = gram_hashes(words, size)[at] ^ _SHORT if len(at) else np.zeros(0, np.uint64)
        kept = wanted(grams)
        found.append((texts[kept], grams[kept], at[kept], np.full(int(kept.sum()), size), np.zeros((int(kept.sum()), 0), np.uint64)))
    texts, grams, at, sizes = (np.concatenate([f[k] for f in found]) for k in range(4))
    widths = np.concatenate([np.full(len(f[0]), f[4].shape[1]) for f in found])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(widths)]).astype(np.int32)), pa.array(np.concatenate([f[4].ravel() for f in found]).view(np.int64)))
    order = np.argsort(texts, kind="stable")
    fields = [pa.array(grams.view(np.int64)), pa.array((at - offsets[texts]).astype(np.int32)), pa.array(sizes.astype(np.int32)), lists]
    rows = pa.StructArray.from_arrays(fields, ["gram", "at", "size", "around"]).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(texts[order], np.arange(len(offsets))).astype(np.int32)), rows)


def item_fingerprints(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (item, gram, size, around); an item of fewer than ten words is one fingerprint as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for row in range(len(batch)):
                words, offsets = word_hashes(batch["text"].slice(row, 1), ALPHANUMERIC)
                short = [len(words)] if 0 < len(words) < SPAN else []
                yield pa.RecordBatch.from_arrays([batch["item"].slice(row, 1), _hits(words, offsets, short, lambda g: np.ones(len(g), bool))], ["item", "hits"])

    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(run, f"item string, hits {_HIT}").select("item", F.explode("hits").alias("hit"))
    return found.select("item", "hit.gram", "hit.size", "hit.around").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document id: ``n_words``, ``n_hit`` and the sorted ids of the ``items`` with text in it.

    A word is hit if ten consecutive words around it occur in an item, or all
    words of a shorter item.  Case, punctuation and white space don't count.
    Null and empty texts have no words.  Rows that share an id are one
    document: repeated rows count once, and of different texts the hits are
    put together.
    """
    prints = item_fingerprints(items, item_col, item_text_col).persist()
    bits = bit_set(prints, "gram")
    short = sorted(row["size"] for row in prints.where(F.size("around") == 0).select("size").distinct().toLocalIterator())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, offsets = word_hashes(batch["text"], ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(offsets)), _hits(words, offsets, short, partial(may_hold, bits))], ["id", "n_words", "hits"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["at"].fill_null(0).to_numpy(zero_copy_only=False)
            size = batch["size"].fill_null(0).to_numpy(zero_copy_only=False)
            start, stop = at.copy(), at + size
            full = np.flatnonzero(batch["theirs"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            ours, theirs = (batch[c].take(pa.array(full)).flatten().to_numpy(zero_copy_only=False).reshape(len(full), GRAM + 2 * _AROUND) for c in ("ours", "theirs"))
            same = (ours == theirs) & (ours != 0)
            start[full] -= np.cumprod(same[:, :_AROUND][:, ::-1], axis=1).sum(axis=1).astype(np.int32)
            stop[full] += np.cumprod(same[:, -_AROUND:], axis=1).sum(axis=1).astype(np.int32)
            shared = np.zeros(len(batch), bool)
            shared[full] = same[:, _AROUND:-_AROUND].all(axis=1) & (stop[full] - start[full] >= SPAN)
            shared |= (size > 0) & (batch["theirs"].value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == 0)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_words"], batch["item"], pa.array(start, mask=~shared), pa.array(stop, mask=~shared)], ["id", "n_words", "item", "start", "stop"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    hits = rows.mapInArrow(scan, f"id {kind}, n_words long, hits {_HIT}").select("id", "n_words", F.explode_outer("hits").alias("hit"))
    # A document without a hit gets a key of its own, so that such rows don't meet in one task.
    hits = hits.select("id", "n_words", "hit.at", F.col("hit.around").alias("ours"), F.coalesce("hit.gram", F.xxhash64("id", "n_words")).alias("key"))
    theirs = prints.select("item", "gram", "size", F.col("around").alias("theirs"))
    matched = hits.join(theirs, (hits["key"] == theirs["gram"]) & hits["at"].isNotNull() & (F.size("ours") == F.size("theirs")), "left")
    runs = matched.select("id", "n_words", "at", "size", "item", "ours", "theirs").mapInArrow(extend, f"id {kind}, n_words long, item string, start int, stop int")
    places = F.when(F.col("start").isNotNull(), F.sequence("start", F.col("stop") - 1))
    whole = runs.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set(places)))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.col("item")))).alias("items"),
    )
    return whole.withColumnRenamed("id", id_col)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
