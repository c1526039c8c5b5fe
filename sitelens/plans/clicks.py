"""Link-click reports and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.time import delay_over, utc_date, utc_hour
from sitelens.functions.urls import cut_query, host_of_url, internal_target
from sitelens.operators.clicks import click_action, link_actions
from sitelens.operators.common import distinct_events
from sitelens.operators.links import latest_fetches, latest_good_links
from sitelens.sources import read_table
from sitelens.storage import job_dir, overwrite_partitions, write_snapshot

LATE_SECONDS = 600
PANEL_ID = "navPanel"


def _clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "click_log")


def link_action_events(spark: SparkSession, source_dir: str, panel_id: str = PANEL_ID) -> DataFrame:
    """Every distinct click with its action (ignore, close, new_window, same_window)."""
    clicks = distinct_events(_clicks(spark, source_dir).select("event_id", "user_id", "href", "target"))
    return link_actions(clicks, panel_id)


def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Replays removed, page url without its query, UTC event date and lateness flag."""
    return distinct_events(clicks).select(
        "event_id", "user_id", "ts", "received_at",
        cut_query(F.col("page_url")).alias("page_url"),
        "href", "target", "link_text",
        utc_date(F.col("ts")).alias("event_date"),
        delay_over(F.col("ts"), F.col("received_at"), LATE_SECONDS).alias("is_late"),
    )


def click_log_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean click table partitioned by event_date; return it.

    A rerun replaces exactly the day partitions present in the input.
    """
    out = out_dir or job_dir(spark, "clicks", source_dir)
    overwrite_partitions(clean_clicks(_clicks(spark, source_dir)), out, ["event_date"])
    written = spark.read.parquet(out)
    return written.select(
        "event_id", "user_id", "ts", "received_at", "page_url", "href", "target", "link_text",
        "event_date", "is_late",
    )


def daily_action_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(utc_date(F.col("ts")).alias("event_date"), "action").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    )


def click_action_job(spark: SparkSession, source_dir: str, out_dir: str | None = None, panel_id: str = PANEL_ID) -> DataFrame:
    """Write labelled clicks (event_id, action) and the daily action summary.

    The labelled table is written first and the summary is computed from it,
    so the day counts always agree with the labels.  Returns the summary.
    """
    out = out_dir or job_dir(spark, "click_actions", source_dir)
    clicks = distinct_events(_clicks(spark, source_dir).select("event_id", "user_id", "ts", "href", "target"))
    labelled = clicks.select("event_id", "user_id", "ts", click_action(F.col("href"), F.col("target"), panel_id).alias("action"))
    labels_path = write_snapshot(labelled, f"{out}/labels")
    summary = daily_action_summary(spark.read.parquet(labels_path))
    summary_path = write_snapshot(summary, f"{out}/daily")
    return spark.read.parquet(summary_path).select("event_date", "action", "clicks", "users")


def restate_click_counts(spark: SparkSession, counts: DataFrame, clicks: DataFrame, table_dir: str, panel_id: str = PANEL_ID) -> DataFrame:
    """Complete the hourly counts of the click stream with the late clicks it had to drop.

    ``counts`` has one row (window_start, action, clicks) per hour and action as
    the stream counted them, ``clicks`` is the log.  Late clicks are counted anew
    from the log in every run and set beside the stream's counts, never added to
    an earlier restatement, so running the job again changes nothing.  The table
    is replaced as a whole, and readers see the old one until then.

    Columns: window_start, action, clicks (all of them), late_clicks.
    """
    late = distinct_events(clicks.where(delay_over(F.col("ts"), F.col("received_at"), LATE_SECONDS)).select("event_id", "ts", "href", "target"))
    added = late.groupBy(utc_hour(F.col("ts")).alias("window_start"), click_action(F.col("href"), F.col("target"), panel_id).alias("action")).agg(
        F.count(F.lit(1)).alias("late_clicks")
    )
    zero = F.lit(0).cast("long")
    late_clicks = F.coalesce("late_clicks", zero)
    restated = counts.join(added, ["window_start", "action"], "full").select(
        "window_start", "action", (F.coalesce("clicks", zero) + late_clicks).alias("clicks"), late_clicks.alias("late_clicks")
    )
    return spark.read.parquet(write_snapshot(restated, table_dir)).select("window_start", "action", "clicks", "late_clicks")


CLICK_COUNTS_RESTATED_SQL = """
WITH c AS (SELECT DISTINCT event_id, ts, href, target, epoch_us(received_at) - epoch_us(ts) > 600000000 AS late FROM click_log)
SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start,
       CASE WHEN href IS NULL OR href IN ('', '#') THEN 'ignore' WHEN href = '#navPanel' THEN 'close'
            WHEN target = '_blank' THEN 'new_window' ELSE 'same_window' END AS action,
       count(*)::BIGINT AS clicks, count(*) FILTER (late)::BIGINT AS late_clicks
FROM c GROUP BY 1, 2
"""


def click_top_hrefs(spark: SparkSession, source_dir: str, top: int = 10, panel_id: str = PANEL_ID) -> DataFrame:
    """Each site's ten most clicked navigating hrefs (ties by href)."""
    clicks = distinct_events(_clicks(spark, source_dir).select("event_id", "user_id", "page_url", "href", "target"))
    nav = clicks.filter(~click_action(F.col("href"), F.col("target"), panel_id).isin("ignore", "close"))
    counts = nav.groupBy(host_of_url(F.col("page_url")).alias("host"), "href").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    )
    # row_number with a limit is planned as a group limit that also runs before the shuffle.
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.col("clicks").desc(), F.col("href").asc()))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "host", F.col("rank").cast("int"), "href", "clicks", "users"
    )


def click_broken_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal click targets never crawled or whose latest fetch failed."""
    clicks = distinct_events(_clicks(spark, source_dir).select("event_id", "user_id", "page_url", "href"))
    host = host_of_url(F.col("page_url"))
    targets = clicks.select("event_id", "user_id", internal_target(F.col("href"), host).alias("target_url")).filter(
        F.col("target_url").isNotNull()
    )
    status = latest_fetches(read_table(spark, source_dir, "site_pages"), good_only=False).select(
        F.col("url").alias("target_url"), F.col("http_status").alias("status")
    )
    # Popular targets are counted before the join, which then sees one row per target.
    counts = targets.groupBy("target_url").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")
    )
    return counts.join(status, on="target_url", how="left").filter(
        F.col("status").isNull() | (F.col("status") != 200)
    ).select("target_url", "status", "clicks", "users")


def click_link_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks per menu depth of the clicked link (null when not in the menu)."""
    clicks = distinct_events(_clicks(spark, source_dir).select("event_id", "user_id", "page_url", "href"))
    links = latest_good_links(read_table(spark, source_dir, "site_pages"))
    link_depth = links.filter(F.col("href").isNotNull()).groupBy(
        F.col("url").alias("_page"), F.col("href").alias("_href")
    ).agg(F.min("depth").alias("depth"))
    # Repeated clicks of a visitor on a link are counted before the join.
    counts = clicks.groupBy(cut_query(F.col("page_url")).alias("page"), "href", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = counts.join(
        link_depth, (F.col("page") == F.col("_page")) & (F.col("href") == F.col("_href")), "left"
    )
    return joined.groupBy("depth").agg(F.sum("n").alias("clicks"), F.countDistinct("user_id").alias("users"))


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

_ACTION = (
    "CASE WHEN href IS NULL OR href IN ('', '#') THEN 'ignore' WHEN href = '#navPanel' THEN 'close' "
    "WHEN target = '_blank' THEN 'new_window' ELSE 'same_window' END"
)

LINK_ACTIONS_SQL = f"SELECT DISTINCT event_id, user_id, href, target, {_ACTION} AS action FROM click_log"

CLICK_LOG_INGEST_SQL = """
SELECT DISTINCT event_id, user_id, ts, received_at, split_part(page_url, '?', 1) AS page_url, href, target,
       link_text, CAST(timezone('UTC', ts) AS DATE) AS event_date,
       epoch_us(received_at) - epoch_us(ts) > 600000000 AS is_late
FROM click_log
"""

CLICK_ACTION_DAILY_SQL = f"""
WITH c AS (SELECT DISTINCT event_id, user_id, ts, href, target FROM click_log)
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, {_ACTION} AS action, count(*)::BIGINT AS clicks,
       count(DISTINCT user_id)::BIGINT AS users
FROM c GROUP BY 1, 2
"""

CLICK_TOP_HREFS_SQL = """
WITH c AS (SELECT DISTINCT event_id, user_id, page_url, href, target FROM click_log),
a AS (SELECT *, split_part(substr(page_url, 9), '/', 1) AS host FROM c
      WHERE NOT (href IS NULL OR href IN ('', '#', '#navPanel'))),
g AS (SELECT host, href, count(*) AS clicks, count(DISTINCT user_id) AS users FROM a GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY clicks DESC, href) AS rk FROM g)
SELECT host, rk::INT AS rank, href, clicks::BIGINT AS clicks, users::BIGINT AS users FROM r WHERE rk <= 10
"""

CLICK_BROKEN_TARGETS_SQL = """
WITH c AS (SELECT DISTINCT event_id, user_id, page_url, href FROM click_log),
h AS (SELECT *, split_part(substr(page_url, 9), '/', 1) AS host FROM c),
t AS (SELECT event_id, user_id,
        CASE WHEN starts_with(href, '/') AND NOT starts_with(href, '//')
               THEN split_part(split_part('https://' || host || href, '?', 1), '#', 1)
             WHEN starts_with(href, 'https://' || host || '/')
               THEN split_part(split_part(href, '?', 1), '#', 1) END AS target_url
      FROM h),
latest AS (SELECT url, http_status FROM (
      SELECT url, http_status, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM site_pages) WHERE rn = 1)
SELECT t.target_url, l.http_status AS status, count(*)::BIGINT AS clicks, count(DISTINCT t.user_id)::BIGINT AS users
FROM t LEFT JOIN latest l ON l.url = t.target_url
WHERE t.target_url IS NOT NULL AND (l.http_status IS NULL OR l.http_status <> 200)
GROUP BY 1, 2
"""


def new_window_share_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of navigating clicks that open a new window, per site and day."""
    clicks = distinct_events(_clicks(spark, source_dir).select("event_id", "ts", "page_url", "href", "target"))
    navigating = link_actions(clicks, PANEL_ID).where(F.col("action").isin("new_window", "same_window"))
    host = F.regexp_extract("page_url", "^https://([^/]*)", 1)
    opened = F.count_if(F.col("action") == "new_window")
    return navigating.groupBy(host.alias("host"), utc_date(F.col("ts")).alias("event_date")).agg(
        F.count("*").alias("clicks"), opened.alias("new_window_clicks"), (opened / F.count("*")).alias("share")
    )


NEW_WINDOW_SHARE_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, page_url, href, target FROM click_log)
SELECT split_part(substr(page_url, 9), '/', 1) AS host, CAST(timezone('UTC', ts) AS DATE) AS event_date, count(*) AS clicks,
       count(*) FILTER (target = '_blank') AS new_window_clicks, count(*) FILTER (target = '_blank') / count(*)::DOUBLE AS share
FROM e WHERE href IS NOT NULL AND href NOT IN ('', '#', '#navPanel')
GROUP BY 1, 2
"""
