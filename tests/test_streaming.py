"""Streaming jobs equal their batch forms, across out-of-order batches and a restart.

All input rows are made up for the tests.
"""

import datetime as dt
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitelens.functions.bands import default_bands
from sitelens.functions.time import delay_over
from sitelens.operators.bands import band_transitions
from sitelens.operators.panel import toggle_state
from sitelens.operators.touch import swipe_detect
from sitelens.sources.tables import SCHEMAS
from sitelens.streaming import panel, swipes, transitions

T0 = pd.Timestamp("2026-03-02 12:00:00", tz="UTC")


def _write(spark, rows, table, path):
    _frame(spark, rows, table).coalesce(1).write.parquet(path)


def _frame(spark, rows, table):
    def py(v):
        return v.to_pydatetime() if isinstance(v, pd.Timestamp) else v

    return spark.createDataFrame([tuple(py(v) for v in r) for r in rows], SCHEMAS[table])


def _replay(spark, rows, table, folder, parts):
    """Write rows in arrival order as ``parts`` files; return the glob to stream."""
    rows = sorted(rows, key=lambda r: r[3])
    size = -(-len(rows) // parts)
    chunks = [rows[i * size:(i + 1) * size] for i in range(parts)]
    return chunks, f"{folder}/*"


def _touch_rows(seed):
    rnd = random.Random(seed)
    rows, eid = [], 0
    for user in (1, 2):
        t = 0.0
        for _ in range(8):
            t += rnd.choice([5.0, 400.0, 2000.0])
            x, y = rnd.randint(100, 300), rnd.randint(100, 300)
            eid += 1
            rows.append([eid, user, T0 + pd.Timedelta(seconds=t), None, "start", x, y, 1])
            for _ in range(rnd.randint(0, 6)):
                t += rnd.choice([0.01, 0.03, 1.0])
                eid += 1
                rows.append([eid, user, T0 + pd.Timedelta(seconds=t), None, "move",
                             x + rnd.randint(-80, 80), y + rnd.randint(-80, 80), 1])
    for r in rows:
        # arrival delay: mostly prompt, some a few minutes late, a few too late
        r[3] = r[2] + pd.Timedelta(seconds=rnd.choice([1, 2, 3, 120, 500, 900]))
    rows += [list(r) for r in rows[:4]]  # replayed copies
    return rows


def _heartbeat(rows, table):
    last = max(r[3] for r in rows) + pd.Timedelta(days=1)
    blank = [None] * len(SCHEMAS[table].fields)
    blank[0], blank[2], blank[3] = -1, last, last
    return blank


def test_swipe_stream_equals_batch_across_restart(spark, tmp_path):
    rows = _touch_rows(7)
    chunks, glob = _replay(spark, rows, "touch_log", tmp_path / "in", 3)
    beat = _heartbeat(rows, "touch_log")
    beat[1], beat[4], beat[7] = 1, "end", 1
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks[:2]):
        _write(spark, chunk, "touch_log", f"{tmp_path}/in/p{i}")
    swipes.run_swipe_job(spark, glob, table, ckpt)
    _write(spark, chunks[2], "touch_log", f"{tmp_path}/in/p2")
    _write(spark, [beat], "touch_log", f"{tmp_path}/in/p3")
    got = sorted(tuple(r) for r in swipes.run_swipe_job(spark, glob, table, ckpt).collect())

    src = _frame(spark, rows, "touch_log")
    on_time = src.filter(~delay_over(F.col("ts"), F.col("received_at"), 600))
    want = swipe_detect(on_time, max_anchor_age_s=1800).select("user_id", "gesture_id", "side", "event_id", "ts")
    assert got == sorted(tuple(r) for r in want.collect())
    assert len(got) == len(set(got))


def _panel_rows(seed):
    rnd = random.Random(seed)
    kinds = ["toggle", "toggle", "nav_link", "escape", "outside_click", "inside_click", None, "Toggle"]
    rows = []
    for eid in range(1, 80):
        t = T0 + pd.Timedelta(seconds=eid * rnd.choice([1, 30, 200]))
        rows.append([eid, rnd.choice([1, 2, None]), t, t + pd.Timedelta(seconds=rnd.choice([1, 60, 590, 700])),
                     rnd.choice(kinds), rnd.choice(["navPanel", "searchPanel"])])
    return rows + [list(r) for r in rows[:3]]


def test_panel_state_stream_equals_batch_across_restart(spark, tmp_path):
    rows = _panel_rows(3)
    chunks, glob = _replay(spark, rows, "panel_log", tmp_path / "in", 3)
    table, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write(spark, chunks[0], "panel_log", f"{tmp_path}/in/p0")
    panel.run_panel_state_job(spark, glob, table, ckpt)
    for i in (1, 2):
        _write(spark, chunks[i], "panel_log", f"{tmp_path}/in/p{i}")
    got = sorted(tuple(r) for r in panel.run_panel_state_job(spark, glob, table, ckpt).collect())

    src = _frame(spark, rows, "panel_log")
    states = toggle_state(src.filter(~delay_over(F.col("ts"), F.col("received_at"), 600)))
    last = F.max_by(F.struct("visible", "event_id", "ts"), F.struct("ts", "event_id"))
    want = states.groupBy("user_id", "panel").agg(last.alias("l"), F.count(F.lit(1)).alias("events")).select(
        "user_id", "panel", "l.visible", F.col("l.event_id"), F.col("l.ts"), "events")
    assert got == sorted(tuple(r) for r in want.collect())


def test_one_date_in_the_future_makes_no_other_event_late(spark, tmp_path):
    # Made-up events: the second one's clock is ten years ahead.
    def at(seconds):
        return T0 + pd.Timedelta(seconds=seconds)

    events = [[1, 1, at(0), at(1), "toggle", "navPanel"], [2, 2, at(3650 * 86_400), at(2), "toggle", "navPanel"],
              [3, 1, at(60), at(61), "toggle", "navPanel"], [4, 3, at(90), at(91), "toggle", "navPanel"]]
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, event in enumerate(events):
        _write(spark, [event], "panel_log", f"{tmp_path}/in/p{i}")
        state = panel.run_panel_state_job(spark, f"{tmp_path}/in/*", table, checkpoint)
    got = {r["user_id"]: (r["visible"], r["last_event_id"], r["events"]) for r in state.collect()}
    assert got == {1: (False, 3, 2), 2: (True, 2, 1), 3: (True, 4, 1)}


def test_band_transition_stream_equals_batch(spark, tmp_path):
    rnd = random.Random(5)
    rows = []
    for eid in range(1, 120):
        t = T0 + pd.Timedelta(seconds=eid * 40 + rnd.random())
        rows.append([eid, rnd.choice([1, 2, 3, None]), t, t + pd.Timedelta(seconds=rnd.choice([1, 300, 650])),
                     rnd.choice([700, 980, 981, 1300, None]), 600, 1.0, "resize"])
    rows += [list(r) for r in rows[:3]]
    chunks, glob = _replay(spark, rows, "viewport_log", tmp_path / "in", 3)
    beat = _heartbeat(rows, "viewport_log")
    for i, chunk in enumerate(chunks + [[beat]]):
        _write(spark, chunk, "viewport_log", f"{tmp_path}/in/p{i}")
    got = transitions.run_band_transition_job(spark, glob, default_bands(), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    src = _frame(spark, rows, "viewport_log")
    want = band_transitions(src.filter(~delay_over(F.col("ts"), F.col("received_at"), 600)), "user_id", "width",
                            default_bands(), ">", "medium").select("user_id", "event_id", "ts", "width", "edge")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
