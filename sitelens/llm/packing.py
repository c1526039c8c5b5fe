"""Pack tokenised documents into training sequences of fixed length with little padding.

Documents are cut into pieces of at most one sequence.  The pieces are dealt at
random into groups, and within each group first-fit decreasing puts the longest
piece into the first sequence with room, found through a tournament tree over
the free room of all sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.words import small_batches, span_hashes, text_bytes, word_spans

SEQUENCE = 2048
#: Pieces packed together; a task packs one group after another.
GROUP = 32_768
END = 1
#: Encoded strings that a task remembers before it starts anew.
MOST_STRINGS = 1_000_000


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; no length may exceed ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)  # each inner node holds the most room below it
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


class WordTokenizer:
    """A tokenizer that never joins text across blanks, run once per different blank-separated string."""

    #: Strings that are encoded as one.
    joined = 512

    def __init__(self, definition: str, end: int = END) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = next(t for t in json.loads(definition)["added_tokens"] if t["special"])
        self.end = end
        self._forget()

    def _forget(self) -> None:
        """Start without any string but the end id, which is entry 0."""
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.stops = np.array([self.end], np.uint32), np.array([0, 1])

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings in a row, and how many each has.

        Many strings are encoded as one, with a special token between them,
        since each call costs more than a short string does.
        """
        mark = self.mark["content"]
        if any(mark in s for s in strings):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            return np.array([i for e in encoded for i in e], np.uint32), np.array([len(e) for e in encoded])
        joined = [mark.join(strings[k : k + self.joined]) + mark for k in range(0, len(strings), self.joined)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.mark["id"])
        return ids[ids != self.mark["id"]], np.diff(ends, prepend=-1) - 1

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the strings that the texts are encoded by."""
        return word_spans(data, offsets, ~np.isin(np.arange(256), [10, 32]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and the offset of each text."""
        data, offsets = text_bytes(texts)
        starts, stops = self.spans(data, offsets)
        encoded = pa.array(span_hashes(data, starts, stops, fold=False)).dictionary_encode()
        keys, places = encoded.dictionary.to_numpy(), encoded.indices.to_numpy(zero_copy_only=False)
        if len(self.keys) > MOST_STRINGS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys)
        first = np.zeros(len(keys), np.int64)
        first[places[::-1]] = np.arange(len(places))[::-1]
        for part in np.array_split(new, len(new) // 16_384 + 1):
            if len(part):
                ids, sizes = self._encode_strings([data[starts[i] : stops[i]].tobytes().decode("utf-8") for i in first[part].tolist()])
                self.ids = np.concatenate([self.ids, ids])
                self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(sizes)])
        numbers = np.concatenate([self.numbers, len(self.numbers) + 1 + np.arange(len(new))])
        self.keys = np.concatenate([self.keys, keys[new]])
        order = np.argsort(self.keys)
        self.keys, self.numbers = self.keys[order], numbers[order]
        words = self.numbers[np.searchsorted(self.keys, keys)][places] if len(keys) else np.zeros(0, np.int64)
        ends = np.searchsorted(starts, offsets[1:])
        words = np.insert(words, ends, 0)  # entry 0 is the end id
        sizes = self.stops[words + 1] - self.stops[words]
        before = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(before[-1]) + np.repeat(self.stops[words] - before[:-1], sizes)
        return self.ids[at], before[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


def token_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Cut every document's ids, closed by the end id, into pieces of at most ``size``.

    ``definition`` is the tokenizer's JSON text.  A null text is empty, so its
    only piece is the end id.  Rows come back as (id, start, length, ids_crc32,
    doc_tokens), with ``ids`` as little-endian 32-bit numbers unless left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in small_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            totals = np.diff(offsets)
            counts = -(-totals // size)
            row = np.repeat(np.arange(len(batch)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
            length = np.minimum(totals[row] - start, size)
            blobs = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip((offsets[row] + start).tolist(), length.tolist(), strict=True)]
            columns = [batch["id"].take(pa.array(row)), pa.array(start), pa.array(length), pa.array([zlib.crc32(b) for b in blobs], pa.int64()), pa.array(totals[row])]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(blobs, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", size: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; all columns stay.

    Pieces are dealt out and ordered by a hash, so a repeated task packs them in
    the same way, and one long document is spread over many groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held = TaskContext.get().partitionId() << 32, []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base
            table = pa.Table.from_batches(held)
            bins, offsets = first_fit_decreasing(table["length"].to_numpy(), size)
            yield from table.append_column("sequence_id", pa.array(base + bins)).append_column("offset", pa.array(offsets)).to_batches()
            base += int(bins.max()) + 1
            held.clear()

        for batch in batches:
            while len(batch):
                part = batch.slice(0, group - sum(map(len, held)))
                held.append(part)
                batch = batch.slice(len(part))
                if sum(map(len, held)) == group:
                    yield from packed()
        if held:
            yield from packed()

    place = F.xxhash64(id_col, "start", "ids_crc32")
    dealt = pieces.repartition(place).sortWithinPartitions(place, id_col, "start")
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.mapInArrow(run, schema)


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = token_pieces(docs, tokenizer_definition(), with_ids=False)
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
