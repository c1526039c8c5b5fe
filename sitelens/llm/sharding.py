"""Consistent placement of rows in shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table, and the shards take turns claiming their next free slot.  Shares differ
by one slot at most, and taking a shard away moves few rows besides its own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
TRAINING_SHARDS = tuple(f"train-{n:03d}" for n in range(256))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Number of the owning shard for each slot; ``size`` must be prime and exceed the number of shards."""
    if not 0 < len(shards) < size or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    at, steps = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "little") % size)
        steps.append(int.from_bytes(digest[8:], "little") % (size - 1) + 1)
    owner, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps):
            slot = at[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % size
            owner[slot], at[shard] = shard, slot
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    owners = F.from_json(F.lit(json.dumps(fill_table(shards, size))), "array<int>")
    return (
        spark.range(1)
        .select(names.alias("names"), F.posexplode(owners).alias("slot", "owner"))
        .select("slot", F.col("names")[F.col("owner")].alias("shard"))
    )


def assign_shards(df: DataFrame, shards: Sequence[str], key: str, fallback: str | None = None, size: int = TABLE_SIZE) -> DataFrame:
    """Add each row's ``slot`` and ``shard``; input columns of those names are replaced.

    Rows with equal keys share a shard.  Rows without a key are spread by
    ``fallback``; where that is missing or null too, they all go to one shard.
    The table has ``size`` rows, whatever the data, and is broadcast.
    """
    place = F.coalesce(df[key].cast("string"), df[fallback].cast("string") if fallback else F.lit(None), F.lit(""))
    rows = df.withColumns({"slot": F.pmod(F.xxhash64(place), F.lit(size)).cast("int")}).drop("shard")
    return rows.join(F.broadcast(lookup_table(df.sparkSession, shards, size)), "slot", "left")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of the training shards by its id."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id")
    return assign_shards(documents, TRAINING_SHARDS, "doc_id").select("doc_id", "slot", "shard")
