"""Continuous swipe detection from the touch stream (append each swipe once).

A device's events are dealt into slices of time, so a busy device or a backlog is
spread over several tasks.  The devices of a slice share a few groups, since Spark
calls Python once per group.  A slice finds the swipes of the gestures that start
in it; it also gets the events that follow, as far as an anchor lasts, which
continue or replace its gestures.

State holds the events not yet final and, per device, the current anchor (the
latest start) with the swipes already found from it.  Each call puts them in
``(ts, event_id)`` order with the new events, looks at the final ones (before the
watermark), and emits every side's first qualifying move.  An anchor is not used
by moves more than ``max_anchor_age_s`` after its start; state of an idle slice is
dropped once its anchors have expired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sitelens.operators.touch import ACROSS, ALONG
from sitelens.workers import ship_package
from sitelens.streaming.common import (
    GROUPS,
    on_time_events,
    read_stream,
    run_until_caught_up,
    stream_checkpoint,
    visitor_group,
)

MAX_ANCHOR_AGE_S = 1800
SLICE_SECONDS = 3600
OUTPUT_SCHEMA = "user_id long, gesture_id long, side string, event_id long, ts_us long"
STATE_SCHEMA = "touches binary"
TOUCH = ["user_id", "ts_us", "event_id", "role", "x", "y"]
#: A gesture that starts after the slice ends the one before, but is reported elsewhere.
MOVE, REPORTED_MOVE, START_ELSEWHERE, START = range(4)
SIDES = np.array(["left", "right", "top", "bottom"])


def find_swipes(touches: np.ndarray, max_age_us: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every gesture's first move to each side, from rows of ``TOUCH`` by device and time.

    Returns the places of these moves, their sides, and for every row the place of
    the latest start so far (-1 before the first one).
    """
    user, ts, _event, role, x, y = touches.T
    starts = role >= START_ELSEWHERE
    anchor = np.maximum.accumulate(np.where(starts, np.arange(len(touches)), -1))
    used = (anchor >= 0) & ~starts & (user[anchor] == user) & (role[anchor] == START) & (ts - ts[anchor] <= max_age_us)
    dx, dy = x[anchor] - x, y[anchor] - y
    flat, upright = abs(dy) < ACROSS, abs(dx) < ACROSS
    side = np.select([flat & (dx > ALONG), flat & (dx < -ALONG), upright & (dy > ALONG), upright & (dy < -ALONG)], range(4), -1)
    found = np.flatnonzero(used & (side >= 0))
    _, first = np.unique(anchor[found] * len(SIDES) + side[found], return_index=True)
    return found[first], side[found[first]], anchor


def _detect(max_age_us: int):
    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(TOUCH))
        touches = np.concatenate([known, *(pdf[TOUCH].to_numpy(np.int64) for pdf in pdfs)])
        touches = touches[np.lexsort((touches[:, 2], touches[:, 1], touches[:, 0]))]
        watermark_us = state.getCurrentWatermarkMs() * 1000
        final = touches[:, 1] < watermark_us
        waiting, touches = touches[~final], touches[final]
        user, ts, event, role, _x, _y = touches.T
        moves, sides, anchor = find_swipes(touches, max_age_us)

        # Later moves can use the last start of each device, if it is of this slice and has not expired.
        last = np.flatnonzero(np.append(user[1:] != user[:-1], True)[: len(user)])
        last = last[(anchor[last] >= 0) & (user[anchor[last]] == user[last])]
        anchors = anchor[last]
        anchors = anchors[(role[anchors] == START) & (ts[anchors] + max_age_us >= watermark_us)]
        reported = touches[moves[np.isin(anchor[moves], anchors)]]
        reported[:, 3] = REPORTED_MOVE
        kept = np.concatenate([touches[anchors], reported, waiting])
        if len(kept):
            state.update((kept.tobytes(),))
            state.setTimeoutTimestamp(int(waiting[:, 1].max() if len(waiting) else ts[anchors].max() + max_age_us) // 1000 + 1)
        else:
            state.remove()
        new = role[moves] == MOVE
        moves, sides = moves[new], sides[new]
        if len(moves):
            yield pd.DataFrame({"user_id": user[moves], "gesture_id": event[anchor[moves]], "side": SIDES[sides], "event_id": event[moves], "ts_us": ts[moves]})

    return run


def swipe_stream(touches: DataFrame, max_anchor_age_s: int = MAX_ANCHOR_AGE_S, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Streaming swipes ``(user_id, gesture_id, side, event_id, ts)`` from raw touches."""
    ship_package()
    placed = F.col("x").isNotNull() & F.col("y").isNotNull()
    kept = on_time_events(touches).filter(F.col("user_id").isNotNull() & F.col("kind").isin("start", "move") & placed)
    events = kept.select("user_id", "event_id", "event_time", F.unix_micros("ts").alias("ts_us"), "kind", F.col("x").cast("long"), F.col("y").cast("long"))
    second = 1_000_000
    first, last = (F.floor((F.col("ts_us") - age * second) / (slice_seconds * second)) for age in (max_anchor_age_s, 0))
    sliced = events.withColumn("slice", F.explode(F.sequence(first, last))).withColumn("group", visitor_group(F.col("user_id"), GROUPS))
    role = F.when(F.col("kind") == "move", MOVE).when(F.col("slice") == last, START).otherwise(START_ELSEWHERE)
    swipes = sliced.withColumn("role", role.cast("long")).drop("kind").groupBy("slice", "group").applyInPandasWithState(
        _detect(max_anchor_age_s * 1_000_000),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return swipes.select("user_id", "gesture_id", "side", "event_id", F.timestamp_micros("ts_us").alias("ts"))


def start_swipe_job(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the job: touches under ``source_path`` -> swipe table ``table_dir``."""
    stream = read_stream(spark, source_path, "touch_log", max_files_per_trigger)
    writer = (
        swipe_stream(stream)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "swipes", source_path, table_dir))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_swipe_job(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str | None = None, **options) -> DataFrame:
    """Process everything available, then return the swipe table."""
    run_until_caught_up(start_swipe_job(spark, source_path, table_dir, checkpoint, **options))
    return spark.read.parquet(table_dir).select("user_id", "gesture_id", "side", "event_id", "ts")
