"""Toxicity scores from an FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Per-coordinate learning rates suit features of very different frequency, and
the L1 term leaves most weights at exactly zero, so the model is a short list
of buckets and weights that travels with the scoring job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.words import ALPHANUMERIC, distinct, gram_hashes, gram_starts, small_batches, word_hashes

BITS = 22
#: (words, words left out after the first): single words, pairs and skip-pairs.
GRAMS = ((1, 0), (2, 0), (2, 1))
#: The model learns from at most this many labelled documents, chosen by the hash of their id.
TRAINING_ROWS = 12_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class Model:
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of gram: the buckets in text order, and the number of the text that each is from."""
    hashes, offsets = word_hashes(texts, ALPHANUMERIC)
    for n, gap in GRAMS:
        at, text = gram_starts(offsets, n + gap)
        yield (gram_hashes(hashes, n, gap)[at] >> np.uint64(64 - BITS)).astype(np.int64), text


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        buckets, texts = map(np.concatenate, zip(*_features(batch["text"]), strict=True))
        keys = distinct(texts << BITS | buckets)
        offsets = np.searchsorted(keys >> BITS, np.arange(len(batch) + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array((keys & ((1 << BITS) - 1)).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], lists], ["place", "label", "features"])


def train(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 2.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1, seen_in: int = 3) -> Model:
    """Fit by one pass per epoch over the rows in the given order; each row lists its distinct buckets."""
    used, counts = np.unique(np.concatenate([*rows, np.zeros(0, np.int32)]), return_counts=True)
    used = used[counts >= seen_in]  # a bucket of very few rows says nothing about others
    place = np.zeros(1 << BITS, np.int32)
    place[used] = np.arange(1, len(used) + 1)  # coordinate 0 is the bias
    rows = [np.concatenate([[0], p[p > 0]]) for p in (place[r] for r in rows)]
    z, n = np.zeros(len(used) + 1), np.zeros(len(used) + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - l1, 0) * -np.sign(z[at])
        return shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    w = weights(slice(None))
    kept = np.flatnonzero(w[1:])
    return Model(used[kept].astype(np.int64), w[1:][kept], float(w[0]))


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from labelled documents.

    Rows without an id or a label are left out; of repeated labels for an id the
    highest counts.  Without any label the model scores every text 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    chosen = known.withColumn("place", F.xxhash64("id")).orderBy("place", "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("place", "label", "text")
    featured = texts.mapInArrow(_distinct_features, "place long, label double, features array<int>")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, label, rows = [], [], []
        for batch in batches:
            place += batch["place"].to_pylist()
            label += batch["label"].to_pylist()
            rows += [x.values.to_numpy(zero_copy_only=False) for x in batch["features"]]
        order = sorted(range(len(place)), key=lambda i: (place[i], label[i], len(rows[i])))
        model = train([rows[i] for i in order], np.array([label[i] for i in order]))
        yield pa.RecordBatch.from_pylist([{"buckets": model.buckets, "weights": model.weights, "bias": model.bias}])

    row = featured.repartition(1).mapInArrow(learn, "buckets array<long>, weights array<double>, bias double").first()
    return Model(np.array(row["buckets"], np.int64), np.array(row["weights"]), row["bias"]) if row else Model(np.zeros(0, np.int64), np.zeros(0), 0.0)


def _scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    buckets, weights, bias = model.buckets, model.weights, model.bias
    weight_of = np.zeros(1 << BITS, np.float32)
    weight_of[buckets] = weights

    def run(texts: pa.Array) -> np.ndarray:
        hits = []
        for bucket, text in _features(texts):
            hit = np.flatnonzero(weight_of[bucket])
            hits.append(text[hit] << BITS | bucket[hit])
        hits = distinct(np.concatenate(hits))  # a repeated gram counts once
        total = bias + np.bincount(hits >> BITS, weight_of[hits & ((1 << BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    return run


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) per input row; a null or empty text gets the score of the bias alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores(batch["text"]))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below the threshold, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(model)
        for batch in small_batches(batches, text_col):
            yield batch.filter(pa.array(scores(batch[text_col]) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Every third document, by the checksum of its id, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_labels(spark: SparkSession, docs: DataFrame, source_dir: str) -> Model:
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit(docs, labels, "toxic")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, fit_labels(spark, docs, source_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
