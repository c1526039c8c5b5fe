"""Rank documents for many word queries at once.

The documents of a block are grouped, for each query, by which of its terms they
hold, read off one bitmap per term.  All documents of a group share the highest
score they could reach, so groups are scored from the most promising one down,
until no other group can still enter the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.bitsets import bit_set, may_hold
from sitelens.llm.words import ALPHANUMERIC, small_batches, word_hashes
from sitelens.storage import checkpoint_root

MOST = 50
#: Documents in a block, and the queries and terms that are searched in one pass over all blocks.
BLOCK, QUERIES, TERMS = 8192, 4096, 1 << 15
#: Documents that are scored before the groups left are looked at again.
STEP = 256


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def query_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct rows (item, term) with the hash of every term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            terms, offsets = word_hashes(batch["text"], ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([batch["item"], _lists(terms.view(np.int64), offsets)], ["item", "terms"])

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).where("item is not null")
    return rows.mapInArrow(run, f"item {dict(rows.dtypes)['item']}, terms array<long>").select("item", F.explode("terms").alias("term")).distinct()


def count_terms(docs: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, size, terms, counts) of all documents with words; terms outside the set ``wanted`` are only counted in ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, offsets = word_hashes(batch["text"], ALPHANUMERIC)
            sizes = np.diff(offsets)
            kept = may_hold(wanted, words)
            words, text = words[kept], np.repeat(np.arange(len(batch)), sizes)[kept]
            order = np.lexsort((words, text))
            words, text = words[order], text[order]
            first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])])) if len(words) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(words)))
            ends = np.searchsorted(text[first], np.arange(len(batch) + 1))
            columns = [batch["id"], pa.array(sizes), _lists(words[first].view(np.int64), ends), _lists(counts, ends)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "terms", "counts"]).filter(pa.array(sizes > 0))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, size long, terms array<long>, counts array<long>")


class Block:
    """Some documents with a bitmap per term, and what each term adds to a score before its weight."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: np.ndarray, documents: int, words: int) -> None:
        size, many = batch["size"].to_numpy(), len(batch)
        terms, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
        text = np.repeat(np.arange(many), batch["terms"].value_lengths().to_numpy())
        slots = np.searchsorted(vocabulary, terms)
        known = vocabulary[np.minimum(slots, len(vocabulary) - 1)] == terms
        self.slots, text, counts = slots[known], text[known], counts[known]
        length = 50 + (50 * size * documents) // words
        self.gains = (1_000_000_000 * counts) // (1000 * counts + 20 * length[text])
        self.starts = np.searchsorted(text, np.arange(many + 1))
        self.ids, self.many = batch["id"], many

        order = np.argsort(self.slots, kind="stable")
        width = -(-many // 8)
        place = self.slots[order] * width + text[order] // 8
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.bitmaps = np.zeros((len(vocabulary), width), np.uint8)
        self.highest = np.zeros(len(vocabulary), np.int64)
        if len(first):
            self.bitmaps.ravel()[place[first]] = np.bitwise_or.reduceat((128 >> text[order] % 8).astype(np.uint8), first)
            begins = np.flatnonzero(np.diff(self.slots[order], prepend=-1))
            self.highest[self.slots[order][begins]] = np.maximum.reduceat(self.gains[order], begins)

    def groups(self, slots: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents ordered by group, the offsets of the groups, and the highest score each could reach, falling."""
        held = np.unpackbits(self.bitmaps[slots], axis=1, count=self.many)
        group = np.zeros(self.many, np.int64)
        for k in range(0, len(slots), 32):
            masks = np.packbits(held[k : k + 32], axis=0)
            number = np.zeros(self.many, np.int64)
            for row in masks:
                number = number << 8 | row
            group = np.unique(group << 32 | number, return_inverse=True)[1]
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        reach = (weights * self.highest[slots]).astype(float) @ held[:, order[starts]]  # whole numbers below 2**53
        falling = np.argsort(-reach, kind="stable")
        sizes = np.diff(np.append(starts, self.many))[falling]
        stops = np.cumsum(sizes)
        at = np.arange(self.many) + np.repeat(starts[falling] - (stops - sizes), sizes)
        return order[at], np.append(0, stops), reach[falling].astype(np.int64)

    def scores(self, texts: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        sizes = self.starts[texts + 1] - self.starts[texts]
        before = np.append(0, np.cumsum(sizes))
        at = np.arange(before[-1]) + np.repeat(self.starts[texts] - before[:-1], sizes)
        sums = np.append(0, np.cumsum(weight_of[self.slots[at]] * self.gains[at]))
        return sums[before[1:]] - sums[before[:-1]]


def _best(found: pa.Table, most: int) -> pa.Table:
    """The first rows by falling score, then by id; a missing id comes last."""
    return found.take(pc.sort_indices(found, sort_keys=[("score", "descending"), ("id", "ascending")])[:most])


def _search(block: Block, slots: np.ndarray, weights: np.ndarray, weight_of: np.ndarray, best: pa.Table, most: int) -> pa.Table:
    """Put the block's documents that belong to the ``most`` best of a query among those found so far."""
    texts, offsets, reach = block.groups(slots, weights)
    done, step = 0, STEP
    while done < len(reach):
        least = best["score"][-1].as_py() if len(best) == most else 1
        hopeful = int(np.searchsorted(-reach, -least, "right"))  # an equal score may still win by its id
        stop = min(hopeful, max(done + 1, int(np.searchsorted(offsets, offsets[done] + step, "right")) - 1))
        if stop <= done:
            break
        some = texts[offsets[done] : offsets[stop]]
        scores = block.scores(some, weight_of)
        good = scores >= least
        if good.any():
            more = pa.table({"id": block.ids.take(pa.array(some[good])), "score": scores[good]})
            best = _best(pa.concat_tables([best, more]), most)
        done, step = stop, step * 2
    return best


def _search_all(counted: DataFrame, queries: list, documents: int, words: int, most: int) -> DataFrame:
    """Each task's best documents for each of some queries: rows (query, lane, id, score)."""
    vocabulary = np.unique(np.concatenate([np.array(q["terms"], np.int64) for q in queries]))
    wanted = [(np.searchsorted(vocabulary, q["terms"]), np.array(q["weights"], np.int64)) for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        weight_of = np.zeros(len(vocabulary), np.int64)
        for large in batches:
            for first in range(0, len(large), BLOCK):
                batch = large.slice(first, BLOCK)
                block = Block(batch, vocabulary, documents, words)
                best = best or [pa.table({"id": batch["id"][:0], "score": np.zeros(0, np.int64)})] * len(wanted)
                for k, (slots, weights) in enumerate(wanted):
                    weight_of[slots] = weights
                    best[k] = _search(block, slots, weights, weight_of, best[k], most)
                    weight_of[slots] = 0
        lane = TaskContext.get().partitionId() % 64
        for k, found in enumerate(best or []):
            for part in found.combine_chunks().to_batches():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), k)), pa.array(np.full(len(part), lane)), part["id"], part["score"]], ["query", "lane", "id", "score"])

    return counted.mapInArrow(run, f"query long, lane long, id {dict(counted.dtypes)['id']}, score long")


def _batches(queries: DataFrame) -> Iterator[list]:
    """Queries from the table, as many at a time as one pass takes."""
    held, terms = [], 0
    for query in queries.toLocalIterator():
        if held and (len(held) == QUERIES or terms + len(query["terms"]) > TERMS):
            yield held
            held, terms = [], 0
        held.append(query)
        terms += len(query["terms"])
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", most: int = MOST) -> DataFrame:
    """The ``most`` best documents of each item: rows (item, ``rank`` from 1, document id, ``score``).

    Terms are runs of letters, digits and characters beyond ASCII; the case of
    A-Z doesn't count.  A term counts the more, the fewer documents hold it, the
    oftener it occurs in a document and the shorter that is.  Documents without
    any of an item's terms, or only with terms that nearly all documents hold,
    score nothing and are left out.  Equal scores rank by document id.

    Null texts are empty.  Every row of ``docs`` is a document of its own, also
    if it repeats an id or has none (ranked last among equals).  Items that
    share an id are searched as one, with the terms of all; items without an id
    are not searched.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}"
    terms = query_terms(items, item_col, item_text_col).persist()
    count_terms(docs, bit_set(terms, "term"), id_col, text_col).write.parquet(f"{folder}/documents")
    counted = spark.read.parquet(f"{folder}/documents")
    kinds = dict(counted.dtypes) | dict(terms.dtypes)
    schema = f"item {kinds['item']}, rank int, id {kinds['id']}, score long"

    documents, words = counted.agg(F.count("*"), F.sum("size")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holding"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("holding") + 1)))
    queries = terms.join(holding, "term").withColumn("weight", weight).where("weight > 0").groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    queries = queries.select("item", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"))

    found = 0
    for some in _batches(queries):
        best = _search_all(counted, some, documents, words, most)
        order = [F.desc("score"), F.asc_nulls_last("id")]
        for group in (["query", "lane"], ["query"]):  # in two steps, so that one item's rows of all tasks don't meet at once
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
        names = spark.createDataFrame([(k, query["item"]) for k, query in enumerate(some)], f"query long, item {kinds['item']}")
        best.join(names, "query").select("item", "rank", "id", "score").write.parquet(f"{folder}/found/part={found}")
        found += 1
    terms.unpersist()
    ranked = spark.read.schema(schema).parquet(f"{folder}/found").select("item", "rank", "id", "score") if found else spark.createDataFrame([], schema)
    return ranked.withColumnsRenamed({"item": item_col, "id": id_col})


def benchmark_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
