"""Continuous band transitions from the viewport stream.

A visitor's events are dealt into slices of time, so a busy visitor or a backlog
is spread over several tasks.  The visitors of a slice share a few groups, since
Spark calls Python once per group.  For each visitor a slice appends, once each,
the first event and every event whose condition differs from the one before.  Whether a first event is a transition depends on the slice before it,
which ``transition_table`` looks up when the table is read.

Per visitor, state holds the condition of the latest final event and the events
not yet final; an event is final once its time is before the watermark, i.e. once
no earlier one can still arrive.  State is dropped when the slice is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sitelens.functions.bands import Band, condition, find_band
from sitelens.operators.bands import crossings
from sitelens.streaming.common import (
    GROUPS,
    dumps,
    loads,
    on_time_events,
    read_stream,
    run_until_caught_up,
    stream_checkpoint,
    visitor_group,
)
from sitelens.workers import ship_package

SLICE_SECONDS = 3600
OUTPUT_SCHEMA = "user_id long, slice long, event_id long, ts_us long, width int, inside boolean"
STATE_SCHEMA = "visitors string"


def _changes(slice_us: int):
    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        number, visitors = int(key[0]), {user: (inside, buf) for user, inside, buf in loads(state.get[0] if state.exists else None)}
        for pdf in pdfs:
            for u, t, e, w, c in zip(pdf["user_id"], pdf["ts_us"], pdf["event_id"], pdf["width"], pdf["inside"]):
                visitors.setdefault(int(u), (None, []))[1].append([int(t), int(e), int(w), bool(c)])
        watermark_us, end_us = state.getCurrentWatermarkMs() * 1000, (number + 1) * slice_us
        out, kept, latest = [], [], None
        for user, (inside, buf) in visitors.items():
            buf.sort(key=lambda r: (r[0], r[1]))
            done = 0
            for ts, event_id, width, now_inside in buf:
                if ts >= watermark_us:
                    latest = max(latest or 0, buf[-1][0])
                    break
                if now_inside != inside:
                    out.append((user, number, event_id, ts, width, now_inside))
                    inside = now_inside
                done += 1
            kept.append([user, inside, buf[done:]])
        if end_us <= watermark_us:
            state.remove()
        else:
            state.update((dumps(kept),))
            state.setTimeoutTimestamp((latest or end_us) // 1000 + 1)
        if out:
            yield pd.DataFrame(out, columns=["user_id", "slice", "event_id", "ts_us", "width", "inside"])

    return run


def band_change_stream(viewports: DataFrame, band: Band, op: str = ">", slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Streaming first events and changes of every slice."""
    ship_package()
    kept = on_time_events(viewports).filter(F.col("user_id").isNotNull() & F.col("width").isNotNull())
    slice_us = slice_seconds * 1_000_000
    rows = kept.select(
        "user_id", "event_id", "event_time", F.unix_micros("ts").alias("ts_us"), "width",
        condition(F.col("width"), band, op).alias("inside"),
    ).withColumn("slice", F.floor(F.col("ts_us") / slice_us))
    grouped = rows.withColumn("group", visitor_group(F.col("user_id"), GROUPS))
    out = grouped.groupBy("slice", "group").applyInPandasWithState(
        _changes(slice_us), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return out.withColumn("ts", F.timestamp_micros("ts_us")).drop("ts_us")


def transition_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every moment a visitor entered or left the condition, from the table that the stream appends to."""
    changes = spark.read.parquet(table_dir).repartition("user_id", "slice")
    return crossings(changes, "user_id", ["ts", "event_id"], "slice", "inside").select("user_id", "event_id", "ts", "width", "edge")


def start_band_transition_job(
    spark: SparkSession,
    source_path: str,
    bands: list[Band],
    table_dir: str,
    checkpoint: str | None = None,
    op: str = ">",
    band: str = "medium",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    stream = read_stream(spark, source_path, "viewport_log", max_files_per_trigger)
    writer = (
        band_change_stream(stream, find_band(bands, band), op)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "band_transitions", source_path, table_dir))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_band_transition_job(spark: SparkSession, source_path: str, bands: list[Band], table_dir: str, checkpoint: str | None = None, **options) -> DataFrame:
    run_until_caught_up(start_band_transition_job(spark, source_path, bands, table_dir, checkpoint, **options))
    return transition_table(spark, table_dir)
