"""Match rows with the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.time import time_split
from sitelens.operators.sequence import sequence_scan

SPLIT_SECONDS = 3600


def latest_before(
    rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, event_id: str, take: Sequence[str], split_seconds: int = SPLIT_SECONDS
) -> DataFrame:
    """Add to every row the columns ``take`` of its key's latest event at or before ``at``.

    The latest event has the largest ``(event_at, event_id)``, however long ago
    it was.  Both tables have the column ``key``.  Rows without a key, a time or
    an earlier event get nulls; no row is lost or repeated.  Names in ``take``
    must not be columns of ``rows``.

    Both tables are stacked and scanned in slices of time, so a key with very
    many rows is spread over many tasks, and nothing is compared pairwise.
    """
    row_type, found_type = rows.schema.simpleString(), events.select(*take).schema.simpleString()
    found = F.lit(None).cast(found_type)
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    asking = rows.where(usable).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.lit(None).cast(events.schema[event_id].dataType).alias("_id"), found.alias("_found"), F.struct(*rows.columns).alias("_row")
    )
    known = events.where(F.col(key).isNotNull() & F.col(event_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_at).alias("_at"), F.lit(0).alias("_asks"), F.col(event_id).alias("_id"), F.struct(*take).alias("_found"), F.lit(None).cast(row_type).alias("_row")
    )
    both = known.unionByName(asking).withColumn("_split", time_split(F.col("_at"), split_seconds)).repartition("_key", "_split")
    matched = sequence_scan(both, ["_key"], ["_at", "_asks", "_id"], "_split", {"_latest": ("last", F.col("_found"))})
    names = [F.col(f"_latest.{name}").alias(name) for name in take]
    without = rows.where(~usable).select("*", *[found[name].alias(name) for name in take])
    return matched.where("_asks = 1").select("_row.*", *names).unionByName(without)
