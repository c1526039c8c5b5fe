"""Slide-out panel state reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.bands import band_of, find_band, load_bands
from sitelens.operators.asof import latest_before
from sitelens.operators.common import distinct_events
from sitelens.operators.panel import open_episodes, toggle_state
from sitelens.operators.stats import exact_median
from sitelens.sources import read_table
from sitelens.storage import ensure_checkpoint_dir

SNAPSHOT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _panel(spark, source_dir):
    return read_table(spark, source_dir, "panel_log").select("event_id", "user_id", "ts", "kind", "panel")


def panel_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every kept panel event with the state after it."""
    return toggle_state(_panel(spark, source_dir)).select("event_id", "user_id", "panel", "ts", "kind", "visible")


def panel_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period a visitor's panel stayed open, and what closed it."""
    return open_episodes(_panel(spark, source_dir)).select(
        "user_id", "panel", "open_event_id", "open_ts", "close_event_id", "close_ts", "close_kind", "seconds"
    )


def panel_close_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes per (panel, close kind) with visitors and the exact median length."""
    ensure_checkpoint_dir(spark)
    # Counts and medians both read the episodes: find them once.
    eps = panel_episodes(spark, source_dir).select(
        "panel", "close_kind", "user_id", "open_event_id", "seconds"
    ).checkpoint(eager=True)
    counts = eps.groupBy("panel", "close_kind").agg(
        F.count(F.lit(1)).alias("episodes"), F.countDistinct("user_id").alias("users")
    )
    closed = eps.filter(F.col("close_kind").isNotNull())
    med = exact_median(closed, ["panel", "close_kind"], "seconds", "open_event_id", 60.0, out="median_seconds")
    # Join keys may be null (episodes still open): match nulls as equal.
    return counts.join(
        med.withColumnRenamed("panel", "_p").withColumnRenamed("close_kind", "_k"),
        (counts["panel"].eqNullSafe(F.col("_p"))) & (counts["close_kind"].eqNullSafe(F.col("_k"))),
        "left",
    ).select("panel", "close_kind", "episodes", "users", "median_seconds")


def panel_state_snapshot(spark: SparkSession, source_dir: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Each visitor panel's state after its last event before ``as_of``."""
    before = _panel(spark, source_dir).filter(F.col("ts") < F.lit(as_of))
    states = toggle_state(before)
    last = F.max_by(F.struct("visible", "event_id", "ts"), F.struct("ts", "event_id"))
    return states.groupBy("user_id", "panel").agg(last.alias("l")).select(
        "user_id", "panel", F.col("l.visible").alias("visible"), F.col("l.event_id").alias("last_event_id"),
        F.col("l.ts").alias("last_ts"),
    )


def panel_open_bands(spark: SparkSession, source_dir: str, panel: str = "navPanel", moved_at: str = "medium") -> DataFrame:
    """Openings of a panel per width band of the visitor's latest viewport.

    ``menu_in_panel`` tells whether the site keeps its menu in the panel at these
    widths, which it does up to the band ``moved_at``.
    """
    bands = load_bands(read_table(spark, source_dir, "width_bands"))
    opened = panel_episodes(spark, source_dir).where(F.col("panel") == panel).select("user_id", "open_ts")
    viewports = distinct_events(read_table(spark, source_dir, "viewport_log").select("event_id", "user_id", "ts", "width").where("width IS NOT NULL"))
    seen = latest_before(opened, viewports, "user_id", "open_ts", "ts", "event_id", ["width"])
    widest = find_band(bands, moved_at)
    inside = [b.name for b in bands if widest.hi is None or (b.hi is not None and b.hi <= widest.hi)]
    return seen.groupBy(band_of(F.col("width"), bands).alias("band")).agg(F.count(F.lit(1)).alias("openings"), F.countDistinct("user_id").alias("users")).select(
        "band", F.col("band").isin(inside).alias("menu_in_panel"), "openings", "users"
    )


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.
# The state is computed as "toggles since the latest hiding event are odd".

PANEL_STATES_SQL = """
WITH p AS (SELECT DISTINCT event_id, user_id, panel, ts, kind FROM panel_log WHERE user_id IS NOT NULL),
f AS (SELECT *, coalesce(kind IN ('outside_click', 'close_link', 'nav_link', 'swipe'), false) AS hide,
             coalesce(kind = 'toggle', false) AS tog FROM p),
e AS (SELECT *, sum(hide::INT) OVER (PARTITION BY user_id, panel ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING)
               AS epoch FROM f),
s AS (SELECT *, sum(tog::INT) OVER (PARTITION BY user_id, panel, epoch ORDER BY ts, event_id
                                    ROWS UNBOUNDED PRECEDING) AS t FROM e)
SELECT event_id, user_id, panel, ts, kind, t % 2 = 1 AS visible FROM s
"""

PANEL_EPISODES_SQL = f"""
WITH s AS ({PANEL_STATES_SQL}),
l AS (SELECT *, coalesce(lag(visible) OVER (PARTITION BY user_id, panel ORDER BY ts, event_id), false) AS was FROM s),
edges AS (SELECT *, visible AND NOT was AS is_open FROM l WHERE visible <> was),
n AS (SELECT *, lead(event_id) OVER w AS c_id, lead(ts) OVER w AS c_ts, lead(kind) OVER w AS c_kind
      FROM edges WINDOW w AS (PARTITION BY user_id, panel ORDER BY ts, event_id))
SELECT user_id, panel, event_id AS open_event_id, ts AS open_ts, c_id AS close_event_id, c_ts AS close_ts,
       c_kind AS close_kind, (epoch_us(c_ts) - epoch_us(ts)) / 1e6 AS seconds
FROM n WHERE is_open
"""

PANEL_CLOSE_CAUSES_SQL = f"""
WITH e AS ({PANEL_EPISODES_SQL})
SELECT panel, close_kind, count(*)::BIGINT AS episodes, count(DISTINCT user_id)::BIGINT AS users,
       median(seconds) AS median_seconds
FROM e GROUP BY 1, 2
"""

PANEL_STATE_SNAPSHOT_SQL = """
WITH p AS (SELECT DISTINCT event_id, user_id, panel, ts, kind FROM panel_log
           WHERE user_id IS NOT NULL AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
f AS (SELECT *, coalesce(kind IN ('outside_click', 'close_link', 'nav_link', 'swipe'), false) AS hide,
             coalesce(kind = 'toggle', false) AS tog FROM p),
e AS (SELECT *, sum(hide::INT) OVER (PARTITION BY user_id, panel ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING)
               AS epoch FROM f),
s AS (SELECT *, sum(tog::INT) OVER (PARTITION BY user_id, panel, epoch ORDER BY ts, event_id
                                    ROWS UNBOUNDED PRECEDING) AS t,
             row_number() OVER (PARTITION BY user_id, panel ORDER BY ts DESC, event_id DESC) AS rn FROM e)
SELECT user_id, panel, t % 2 = 1 AS visible, event_id AS last_event_id, ts AS last_ts FROM s WHERE rn = 1
"""

PANEL_OPEN_BANDS_SQL = f"""
WITH e AS (SELECT user_id, open_event_id, open_ts FROM ({PANEL_EPISODES_SQL}) WHERE panel = 'navPanel'),
v AS (SELECT DISTINCT event_id, user_id, ts, width FROM viewport_log WHERE width IS NOT NULL AND user_id IS NOT NULL),
j AS (SELECT e.*, v.width, row_number() OVER (PARTITION BY open_event_id ORDER BY v.ts DESC NULLS LAST, v.event_id DESC) AS rn
      FROM e LEFT JOIN v ON v.user_id = e.user_id AND v.ts <= e.open_ts)
SELECT b.band, CASE WHEN b.band IS NOT NULL THEN b.band IN ('medium', 'small', 'xsmall', 'xxsmall') END AS menu_in_panel,
       count(*)::BIGINT AS openings, count(DISTINCT user_id)::BIGINT AS users
FROM j LEFT JOIN width_bands b ON j.width >= coalesce(b.lo, j.width) AND j.width <= coalesce(b.hi, j.width)
WHERE rn = 1 GROUP BY 1, 2
"""
