"""Touch gestures: gesture assignment, swipe detection and summaries.

Per device, in ``(ts, event_id)`` order, a ``start`` with both coordinates
sets the anchor and opens a gesture named by its event_id.  A ``move`` with
both coordinates belongs to the latest anchor; its offsets are measured from
the anchor (``dx = anchor.x - x``, ``dy = anchor.y - y``).  ``end``,
``cancel`` and moves with a missing coordinate change nothing.

Swipe sides use strict thresholds (20 px across, 50 px along):

* left:   ``|dy| < 20 and dx > 50``
* right:  ``|dy| < 20 and dx < -50``
* top:    ``|dx| < 20 and dy > 50``
* bottom: ``|dx| < 20 and dy < -50``

Sides are independent; each gesture reports at most one swipe per side, at
its first qualifying move.  The anchor lookup is an as-of match done with
``sequence_scan`` so that a very busy device is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.time import MICROS_PER_SECOND, time_split
from sitelens.operators.sequence import prepare_events, sequence_scan

SIDES = ("left", "right", "top", "bottom")
ACROSS = 20
ALONG = 50
DEFAULT_SPLIT_SECONDS = 600


def _side_conditions(dx: Column, dy: Column, across: int, along: int) -> dict[str, Column]:
    return {
        "left": (F.abs(dy) < across) & (dx > along),
        "right": (F.abs(dy) < across) & (dx < -along),
        "top": (F.abs(dx) < across) & (dy > along),
        "bottom": (F.abs(dx) < across) & (dy < -along),
    }


def anchored_moves(
    touches: DataFrame,
    key: str = "user_id",
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
    max_anchor_age_s: int | None = None,
    across: int = ACROSS,
    along: int = ALONG,
) -> DataFrame:
    """Starts and moves of every gesture, with offsets and qualifying sides.

    Returns ``(key, gesture_id, is_start, event_id, ts, dx, dy, sides)`` for
    each valid start (``is_start``) and each valid move that has an anchor;
    ``sides`` lists the swipe sides the move qualifies for.  With
    ``max_anchor_age_s`` an anchor is not used by moves more than that many
    seconds after its start.
    """
    kept = touches.filter(F.col(key).isNotNull())
    prepared = prepare_events(kept, [key], time_split(F.col("ts"), split_seconds))
    has_xy = F.col("x").isNotNull() & F.col("y").isNotNull()
    is_start = (F.col("kind") == "start") & has_xy
    is_move = (F.col("kind") == "move") & has_xy
    anchor = F.when(is_start, F.struct(F.col("event_id").alias("id"), F.col("ts").alias("ts"), "x", "y"))
    scanned = sequence_scan(
        prepared.filter(is_start | is_move).withColumn("is_start", is_start),
        [key],
        ["ts", "event_id"],
        "_split",
        {"_anchor": ("last", anchor)},
    )
    usable = F.col("_anchor").isNotNull()
    if max_anchor_age_s is not None:
        age = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("_anchor.ts"))
        usable = usable & (F.col("is_start") | (age <= max_anchor_age_s * MICROS_PER_SECOND))
    dx = F.col("_anchor.x") - F.col("x")
    dy = F.col("_anchor.y") - F.col("y")
    conds = _side_conditions(F.col("dx"), F.col("dy"), across, along)
    sides = F.filter(
        F.array(*[F.when(conds[s], F.lit(s)) for s in SIDES]), lambda s: s.isNotNull()
    )
    return (
        scanned.filter(usable)
        .select(
            key,
            F.col("_anchor.id").alias("gesture_id"),
            "is_start",
            "event_id",
            "ts",
            F.col("_anchor.ts").alias("start_ts"),
            dx.alias("dx"),
            dy.alias("dy"),
        )
        .withColumn("sides", F.when(F.col("is_start"), F.array().cast("array<string>")).otherwise(sides))
    )


def swipe_detect(touches: DataFrame, key: str = "user_id", **kwargs) -> DataFrame:
    """One row per (key, gesture_id, side): the first move qualifying for that side."""
    moves = anchored_moves(touches, key=key, **kwargs)
    first = (
        moves.filter(F.size("sides") > 0)
        .select(key, "gesture_id", F.explode("sides").alias("side"), "ts", "event_id")
        .groupBy(key, "gesture_id", "side")
        .agg(F.min(F.struct("ts", "event_id")).alias("hit"))
    )
    return first.select(key, "gesture_id", "side", F.col("hit.event_id").alias("event_id"), F.col("hit.ts").alias("ts"))


def gesture_summary(touches: DataFrame, key: str = "user_id", **kwargs) -> DataFrame:
    """One row per gesture: moves, duration, largest offsets and whether it swiped."""
    moves = anchored_moves(touches, key=key, **kwargs)
    is_move = ~F.col("is_start")
    return moves.groupBy(key, "gesture_id").agg(
        F.min("start_ts").alias("start_ts"),
        F.count(F.when(is_move, 1)).cast("int").alias("moves"),
        F.coalesce(
            F.max(F.when(is_move, F.unix_micros("ts") - F.unix_micros("start_ts"))), F.lit(0)
        ).alias("_dur_us"),
        F.coalesce(F.max(F.when(is_move, F.abs("dx"))), F.lit(0)).cast("int").alias("max_abs_dx"),
        F.coalesce(F.max(F.when(is_move, F.abs("dy"))), F.lit(0)).cast("int").alias("max_abs_dy"),
        F.max(F.size("sides") > 0).alias("swiped"),
    ).select(
        key,
        "gesture_id",
        "start_ts",
        "moves",
        F.floor(F.col("_dur_us") / 1000).cast("long").alias("duration_ms"),
        "max_abs_dx",
        "max_abs_dy",
        "swiped",
    )
