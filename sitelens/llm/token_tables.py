"""Keep tokenised documents in ORC files, ordered by document id.

ORC packs the ids of a stripe by run-length encoding, and keeps the range of
document ids and a Bloom filter on them for every group of rows.  So tasks read
single stripes, and a search for some documents skips all others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.packing import WordTokenizer, tokenizer_definition
from sitelens.llm.words import small_batches
from sitelens.storage import checkpoint_root

TOKENIZER, END = "byte_bpe_50k.json", 2
ORC = {"compression": "zstd", "orc.stripe.size": 64 << 20, "orc.row.index.stride": 1000, "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01}
#: Blocks that are summed up together when documents are placed in the whole corpus.
SPAN = 1024


def _pairs() -> np.ndarray:
    """For every two bytes in a row: 1 if a cut lies between them, 2 if one lies before both, 4 and 8 around a line break."""
    letter = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
    printed = np.isin(np.arange(256), range(33, 127))
    sign = printed & ~letter & ~np.isin(np.arange(256), range(48, 58))
    visible = printed | np.isin(np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)])  # surely begins a character other than white space
    line = np.isin(np.arange(256), range(9, 14))
    blank = np.arange(256) == 32
    kinds = [(1, letter, sign), (1, printed, line), (2, blank, visible), (4, printed, line), (8, line, visible)]
    return np.bitwise_or.reduce([np.outer(a, b) * np.uint8(bit) for bit, a, b in kinds]).astype(np.uint8).ravel()


_PAIRS = _pairs()


class ByteTokenizer(WordTokenizer):
    """A byte-level tokenizer that joins a word only with one blank before it.

    Texts are cut where such a tokenizer always cuts them, and every different
    string is encoded once.  A special token's name within a text is ordinary text.
    """

    joined = 64

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.zeros(len(data), bool)
        if len(data) > 1:
            pairs = _PAIRS[data[:-1].astype(np.uint16) << 8 | data[1:]]
            pairs[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0  # bytes of different texts
            cut[1:] = pairs & 1
            cut[:-1] |= (pairs & 2).astype(bool)
            cut[2:] |= (pairs[:-1] & pairs[1:] >> 1 & 4).astype(bool)  # after a single line break
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(data))[: len(starts)]


def write_tokens(docs: DataFrame, folder: str, definition: str, id_col: str = "doc_id", text_col: str = "text", end: int = END) -> None:
    """Write rows (doc_id, block, before, size, ids) in ascending id order, one document per row.

    ``ids`` are the text's ``size`` token ids, with the ``end`` id; ``before``
    counts the ids of earlier documents in the same block.  Blocks are ranges of document
    ids.  A null text is empty, rows without an id come first, and rows that
    share one follow each other; many such rows are spread over several blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, block, before = ByteTokenizer(definition, end), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "text"):
            ids, offsets = tokenizer.encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            columns = [batch["id"], pa.array(np.full(len(batch), block)), pa.array(before + offsets[:-1]), pa.array(np.diff(offsets)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "block", "before", "size", "ids"])
            before += int(offsets[-1])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, f"doc_id {dict(rows.dtypes)['id']}, block long, before long, size long, ids array<int>").write.options(**ORC).orc(folder)


def read_tokens(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The rows that ``write_tokens`` has written, or only those of some documents.

    The given ids reach the ORC reader, which skips the stripes and groups of
    rows whose range or Bloom filter excludes them.
    """
    rows = spark.read.orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch["ids"].flatten().to_numpy().astype("<u4"), batch["ids"].value_lengths().to_numpy()
            stops = np.cumsum(sizes, dtype=np.int64)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((stops - sizes).tolist(), stops.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["block"], batch["before"], pa.array(sizes.astype(np.int64)), pa.array(sums, pa.int64())], ["doc_id", "block", "before", "n_tokens", "ids_crc32"])

    stored = read_tokens(spark, folder)
    rows = stored.select("doc_id", "block", "before", "ids").mapInArrow(run, f"doc_id {dict(stored.dtypes)['doc_id']}, block long, before long, n_tokens long, ids_crc32 long")
    # Earlier blocks are added up in two steps, so that no window holds all of them.
    blocks = stored.groupBy("block").agg(F.max(F.col("before") + F.col("size")).alias("ids")).withColumn("span", F.expr(f"block div {SPAN}"))
    earlier = (Window.unboundedPreceding, -1)
    spans = blocks.groupBy("span").agg(F.sum("ids").alias("ids")).select("span", F.sum("ids").over(Window.orderBy("span").rowsBetween(*earlier)).alias("spans"))
    within = blocks.select("block", "span", F.sum("ids").over(Window.partitionBy("span").orderBy("block").rowsBetween(*earlier)).alias("blocks"))
    zero = F.lit(0)
    first = within.join(spans, "span").select("block", (F.coalesce("spans", zero) + F.coalesce("blocks", zero)).alias("first"))
    return rows.join(first, "block").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tokens of every document to ORC files, and read back where each lies in the corpus."""
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), folder, tokenizer_definition(TOKENIZER))
    return token_digests(spark, folder)
