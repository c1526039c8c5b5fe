"""Touch-gesture reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.time import utc_date
from sitelens.operators.touch import gesture_summary, swipe_detect
from sitelens.sources import read_table


def _touches(spark, source_dir):
    return read_table(spark, source_dir, "touch_log").select("event_id", "user_id", "ts", "kind", "x", "y")


def swipes(spark: SparkSession, source_dir: str) -> DataFrame:
    """First qualifying move per (device, gesture, side)."""
    return swipe_detect(_touches(spark, source_dir)).select("user_id", "gesture_id", "side", "event_id", "ts")


def gestures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gesture with moves, duration, largest offsets and whether it swiped."""
    return gesture_summary(_touches(spark, source_dir))


def swipe_side_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Swipes per UTC day and side, with distinct devices and gestures."""
    s = swipes(spark, source_dir)
    return s.groupBy(utc_date(F.col("ts")).alias("event_date"), "side").agg(
        F.count(F.lit(1)).alias("swipes"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("user_id", "gesture_id").alias("gestures"),
    )


def swipe_user_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each device's gestures that became swipes."""
    g = gestures(spark, source_dir)
    return g.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gestures"), F.count(F.when(F.col("swiped"), 1)).alias("swiped_gestures")
    ).withColumn("rate", F.col("swiped_gestures") / F.col("gestures"))


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

_GESTURE_ROWS = """
t AS (SELECT DISTINCT event_id, user_id, ts, kind, x, y FROM touch_log),
v AS (SELECT * FROM t WHERE kind IN ('start', 'move') AND x IS NOT NULL AND y IS NOT NULL),
a AS (SELECT *, last_value(CASE WHEN kind = 'start' THEN event_id END IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid
      FROM v),
g AS (SELECT a.user_id, a.gid, a.kind, a.event_id, a.ts, s.ts AS start_ts, s.x - a.x AS dx, s.y - a.y AS dy
      FROM a JOIN v s ON s.event_id = a.gid)
"""

SWIPES_SQL = (
    "WITH " + _GESTURE_ROWS + """,
sides AS (
  SELECT user_id, gid, 'left' AS side, event_id, ts FROM g WHERE kind = 'move' AND abs(dy) < 20 AND dx > 50
  UNION ALL SELECT user_id, gid, 'right', event_id, ts FROM g WHERE kind = 'move' AND abs(dy) < 20 AND dx < -50
  UNION ALL SELECT user_id, gid, 'top', event_id, ts FROM g WHERE kind = 'move' AND abs(dx) < 20 AND dy > 50
  UNION ALL SELECT user_id, gid, 'bottom', event_id, ts FROM g WHERE kind = 'move' AND abs(dx) < 20 AND dy < -50),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, gid, side ORDER BY ts, event_id) AS rn FROM sides)
SELECT user_id, gid AS gesture_id, side, event_id, ts FROM r WHERE rn = 1
"""
)

GESTURES_SQL = (
    "WITH " + _GESTURE_ROWS + """
SELECT user_id, gid AS gesture_id, min(start_ts) AS start_ts, count(*) FILTER (WHERE kind = 'move')::INT AS moves,
       coalesce(max(CASE WHEN kind = 'move' THEN (epoch_us(ts) - epoch_us(start_ts)) // 1000 END), 0)::BIGINT
         AS duration_ms,
       coalesce(max(CASE WHEN kind = 'move' THEN abs(dx) END), 0)::INT AS max_abs_dx,
       coalesce(max(CASE WHEN kind = 'move' THEN abs(dy) END), 0)::INT AS max_abs_dy,
       coalesce(bool_or(kind = 'move' AND ((abs(dy) < 20 AND abs(dx) > 50) OR (abs(dx) < 20 AND abs(dy) > 50))), false)
         AS swiped
FROM g GROUP BY user_id, gid
"""
)

SWIPE_SIDE_DAILY_SQL = f"""
WITH s AS ({SWIPES_SQL})
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, side, count(*)::BIGINT AS swipes,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT (user_id, gesture_id))::BIGINT AS gestures
FROM s GROUP BY 1, 2
"""

SWIPE_USER_RATE_SQL = f"""
WITH g AS ({GESTURES_SQL})
SELECT user_id, count(*)::BIGINT AS gestures, count(*) FILTER (WHERE swiped)::BIGINT AS swiped_gestures,
       count(*) FILTER (WHERE swiped) / count(*) AS rate
FROM g GROUP BY user_id
"""
