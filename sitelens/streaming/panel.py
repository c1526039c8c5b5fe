"""Continuous panel state: a per-visitor state table kept current by upsert.

A visitor's events are dealt into slices of time, so a busy visitor or a backlog
is spread over several tasks.  The visitors of a slice share a few groups, since
Spark calls Python once per group.  What a slice does to a panel does not depend on the state before it: either something in it hid the
panel, and the toggles after that decide, or its toggles flip the earlier state
an odd or even number of times.  The current state of a panel is the effect of
its slices in order.

Per panel of a visitor, state holds the effect of the slice's final events (those
before the watermark) and the newer events still waiting; it is dropped when the
slice is over.  Every call emits, for the panels with new events, the effect of all
known events in ``(ts, event_id)`` order, so the table is exact after each
micro-batch even when events arrive out of order.  Rows go to a change table; compaction merges the
slices that are over into one row per panel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sitelens.operators.panel import ALWAYS_HIDE, DEFAULT_HIDE_ON, OPTIONAL_HIDE
from sitelens.streaming.common import (
    GROUPS,
    append_changes,
    current_rows,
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
OUTPUT_SCHEMA = "user_id long, panel string, slice long, hidden boolean, odd boolean, last_event_id long, last_ts_us long, events long, over boolean"
STATE_SCHEMA = "panels string"
KEYS, ORDER = ["user_id", "panel", "slice"], ["over", "last_ts", "last_event_id", "events"]
#: What an event does to its panel.
NOTHING, TOGGLE, HIDE = range(3)


def _effect(hidden: bool, odd: bool, actions: Iterable[int]) -> tuple[bool, bool]:
    """Whether anything hid the panel, and whether an odd number of toggles came after that."""
    for action in actions:
        if action == TOGGLE:
            odd = not odd
        elif action == HIDE:
            hidden, odd = True, False
    return hidden, odd


def _track(slice_us: int):
    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        number, changed = int(key[0]), set()
        panels = {(user, panel): known for user, panel, *known in loads(state.get[0] if state.exists else None)}
        for pdf in pdfs:
            for user, panel, *event in zip(*(pdf[c].tolist() for c in ("user_id", "panel", "ts_us", "event_id", "action"))):
                panels.setdefault((user, panel), [False, False, 0, None, None, []])[-1].append(event)
                changed.add((user, panel))
        watermark_us, end_us = state.getCurrentWatermarkMs() * 1000, (number + 1) * slice_us
        over = end_us <= watermark_us
        out, kept = [], []
        for which, (hidden, odd, events, last_ts, last_id, waiting) in panels.items():
            waiting.sort()
            done = [event for event in waiting if event[0] < watermark_us]
            waiting = waiting[len(done) :]
            if done:
                hidden, odd = _effect(hidden, odd, (action for _, _, action in done))
                events, last_ts, last_id = events + len(done), *done[-1][:2]
            kept.append([*which, hidden, odd, events, last_ts, last_id, waiting])
            if over or which in changed:
                if waiting:
                    hidden, odd = _effect(hidden, odd, (action for _, _, action in waiting))
                    last_ts, last_id = waiting[-1][:2]
                out.append((*which, number, hidden, odd, last_id, last_ts, events + len(waiting), over))
        if over:
            state.remove()
        else:
            state.update((dumps(kept),))
            state.setTimeoutTimestamp(end_us // 1000 + 1)
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])

    return run


def panel_state_stream(events: DataFrame, hide_on: Iterable[str] = DEFAULT_HIDE_ON, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Streaming effects of slices (one row per slice changed in a micro-batch)."""
    ship_package()
    hide = [*ALWAYS_HIDE, *(k for k in OPTIONAL_HIDE if k in set(hide_on))]
    kept = on_time_events(events).filter(F.col("user_id").isNotNull())
    action = F.when(F.col("kind") == "toggle", TOGGLE).when(F.col("kind").isin(*hide), HIDE).otherwise(NOTHING)
    rows = kept.select("user_id", "panel", "event_id", "event_time", F.unix_micros("ts").alias("ts_us"), action.alias("action"))
    slice_us = slice_seconds * 1_000_000
    sliced = rows.withColumn("slice", F.floor(F.col("ts_us") / slice_us)).withColumn("group", visitor_group(F.col("user_id"), GROUPS))
    effects = sliced.groupBy("slice", "group").applyInPandasWithState(
        _track(slice_us), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout
    )
    return effects.withColumn("last_ts", F.timestamp_micros("last_ts_us")).drop("last_ts_us")


def _merged(effects: DataFrame) -> DataFrame:
    """One row per panel with the effect of all its slices in order, under the number of the last slice."""
    hidden_in = F.max(F.when(F.col("hidden"), F.col("slice"))).over(Window.partitionBy("user_id", "panel"))
    counts = F.col("odd") & (F.col("_hidden_in").isNull() | (F.col("slice") >= F.col("_hidden_in")))
    last = F.max_by(F.struct("last_event_id", "last_ts"), F.struct("last_ts", "last_event_id"))
    merged = effects.withColumn("_hidden_in", hidden_in).groupBy("user_id", "panel").agg(
        F.max("slice").alias("slice"), F.max("hidden").alias("hidden"), (F.count_if(counts) % 2 == 1).alias("odd"), last.alias("_last"), F.sum("events").alias("events"), F.min("over").alias("over")
    )
    return merged.select("*", "_last.*").select(*effects.columns)


def merge_finished(effects: DataFrame) -> DataFrame:
    """Merge the slices before the first one that can still change; the others stay as they are."""
    changing = effects.where(~F.col("over")).agg(F.min("slice")).first()[0]
    if changing is None:
        return _merged(effects)
    return _merged(effects.where(F.col("slice") < changing)).unionByName(effects.where(F.col("slice") >= changing))


def start_panel_state_job(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    stream = read_stream(spark, source_path, "panel_log", max_files_per_trigger)
    writer = (
        panel_state_stream(stream)
        .writeStream.foreachBatch(lambda batch, batch_id: append_changes(batch, table_dir, batch_id, KEYS, ORDER, merge=merge_finished))
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "panel_state", source_path, table_dir))
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def panel_state_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current state per (user_id, panel), which starts hidden."""
    merged = _merged(current_rows(spark, table_dir, KEYS, ORDER))
    return merged.select("user_id", "panel", F.col("odd").alias("visible"), "last_event_id", "last_ts", "events")


def run_panel_state_job(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str | None = None, **options) -> DataFrame:
    run_until_caught_up(start_panel_state_job(spark, source_path, table_dir, checkpoint, **options))
    return panel_state_table(spark, table_dir)
