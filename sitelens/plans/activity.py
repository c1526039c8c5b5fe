"""Cross-log visitor activity: daily rows, sessions, lateness, distinct visitors."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.bands import band_of, load_bands
from sitelens.functions.time import delay_over, seconds_between, time_split, utc_date
from sitelens.functions.urls import cut_query
from sitelens.operators.asof import latest_before
from sitelens.operators.common import distinct_events
from sitelens.sources import read_table
from sitelens.sources.tables import LOGS
from sitelens.storage import ensure_checkpoint_dir, job_dir, write_snapshot

LATE_SECONDS = 600
SESSION_GAP_SECONDS = 1800
#: No limit in practice: patterns may be as long as the paths.
MOST_PAGES = 2**31 - 1


def all_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four logs stacked: log, event_id, user_id, ts, received_at."""
    out = None
    for name in LOGS:
        df = read_table(spark, source_dir, name).select(
            F.lit(name).alias("log"), "event_id", "user_id", "ts", "received_at"
        )
        out = df if out is None else out.unionByName(df)
    return out


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per log and UTC day: rows, distinct events, copies, late events, largest delay."""
    logs = all_logs(spark, source_dir).select(
        "log", "event_id", utc_date(F.col("ts")).alias("event_date"),
        seconds_between(F.col("ts"), F.col("received_at")).alias("delay_s"),
        delay_over(F.col("ts"), F.col("received_at"), LATE_SECONDS).alias("late"),
    )
    # Copies are identical rows, so each event falls in one (log, day); the
    # first aggregation folds copies, the second one is on small partials.
    per_event = logs.groupBy("log", "event_date", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("late").alias("late"), F.max("delay_s").alias("delay_s")
    )
    return per_event.groupBy("log", "event_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("delay_s").alias("max_delay_s"),
    )


def _known_visitor_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct events of known visitors: log, event_id, user_id, ts.

    Copies are removed log by log, so a task holds the events of one log only,
    with no log name for each.
    """
    events = {name: read_table(spark, source_dir, name).where("user_id IS NOT NULL").select("event_id", "user_id", "ts") for name in LOGS}
    return reduce(DataFrame.unionByName, [distinct_events(df).withColumn("log", F.lit(name)) for name, df in events.items()])


def user_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visitor and UTC day with distinct events per log."""
    events = _known_visitor_events(spark, source_dir)
    counts = {
        "clicks": "click_log",
        "viewports": "viewport_log",
        "touches": "touch_log",
        "panel_events": "panel_log",
    }
    return events.groupBy("user_id", utc_date(F.col("ts")).alias("event_date")).agg(
        *[F.count(F.when(F.col("log") == log, 1)).alias(name) for name, log in counts.items()]
    )


def visits(events: DataFrame, counts: dict[str, Column], first: dict[str, Column] | None = None, last: dict[str, Column] | None = None) -> DataFrame:
    """Visits of every ``user_id``, split by more than 30 minutes without an event.

    Columns: user_id, visit_start, visit_end, the number of events that meet each
    condition in ``counts``, and the least value of each column in ``first`` and
    the greatest in ``last``, which are structs that lead with the order.

    Events of a visitor within the same half hour of the clock are never more
    than 30 minutes apart, so they are first folded into one piece.  That needs
    no sorting of the events, and spreads a very active visitor over many tasks.
    A ``session_window`` then merges pieces whose gap is at most 30 minutes,
    using a per-piece gap of ``(end - start) + 30 minutes`` so a piece's window
    reaches 30 minutes past its last event.
    """
    first, last = first or {}, last or {}
    half_hour = time_split(F.col("ts"), SESSION_GAP_SECONDS).alias("_split")
    pieces = events.where("ts IS NOT NULL").groupBy("user_id", half_hour).agg(
        F.min("ts").alias("p_start"),
        F.max("ts").alias("p_end"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        *[F.min(value).alias(name) for name, value in first.items()],
        *[F.max(value).alias(name) for name, value in last.items()],
    )
    span_us = F.unix_micros("p_end") - F.unix_micros("p_start") + SESSION_GAP_SECONDS * 1_000_000
    zero = F.lit(0)
    gap = F.make_interval(zero, zero, zero, zero, zero, zero, (span_us / 1_000_000).cast("decimal(18,6)"))
    return pieces.groupBy("user_id", F.session_window("p_start", gap).alias("s")).agg(
        F.min("p_start").alias("visit_start"),
        F.max("p_end").alias("visit_end"),
        *[F.sum(name).alias(name) for name in counts],
        *[F.min(name).alias(name) for name in first],
        *[F.max(name).alias(name) for name in last],
    ).drop("s")


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per visitor over all logs, split by more than 30 minutes of inactivity."""
    found = visits(_known_visitor_events(spark, source_dir), {"events": F.lit(True), "clicks": F.col("log") == "click_log"})
    return found.select("user_id", F.col("visit_start").alias("session_start"), F.col("visit_end").alias("session_end"), "events", "clicks")


def visit_table_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per visit: landing and exit page, width band, clicks and form submissions.

    A visit holds a visitor's log events and submissions without a break of more
    than 30 minutes.  The band is that of its first known viewport width.
    """
    out = out_dir or job_dir(spark, "visits", source_dir)
    none = {"page": F.lit(None).cast("string"), "width": F.lit(None).cast("int")}
    own = {"click_log": {"page": cut_query(F.col("page_url"))}, "viewport_log": {"width": F.col("width")}}
    tables = [
        read_table(spark, source_dir, name).select(F.lit(name).alias("log"), "event_id", "user_id", "ts", *[value.alias(c) for c, value in (none | own.get(name, {})).items()])
        for name in LOGS
    ]
    sent = read_table(spark, source_dir, "form_submissions")
    tables.append(sent.select(F.lit("form_submissions").alias("log"), F.col("submission_id").alias("event_id"), "user_id", F.col("submitted_at").alias("ts"), *[value.alias(c) for c, value in none.items()]))
    events = reduce(DataFrame.unionByName, tables).where("user_id IS NOT NULL").dropDuplicates(["log", "event_id"])
    clicked = F.when(F.col("log") == "click_log", F.struct("ts", "event_id", "page"))
    found = visits(
        events,
        {"clicks": F.col("log") == "click_log", "submissions": F.col("log") == "form_submissions"},
        first={"landing": clicked, "viewport": F.when(F.col("width").isNotNull(), F.struct("ts", "event_id", "width"))},
        last={"exit": clicked},
    )
    bands = load_bands(read_table(spark, source_dir, "width_bands"))
    table = found.select(
        "user_id", "visit_start", "visit_end", F.col("landing.page").alias("landing_url"), F.col("exit.page").alias("exit_url"),
        band_of(F.col("viewport.width"), bands).alias("band"), "clicks", "submissions",
    )
    return spark.read.parquet(write_snapshot(table, f"{out}/visits")).select(*table.columns)


def user_distinct_approx_daily(spark: SparkSession, source_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct visitors per UTC day over all four logs (HyperLogLog++)."""
    logs = all_logs(spark, source_dir).filter(F.col("user_id").isNotNull())
    return logs.groupBy(utc_date(F.col("ts")).alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def visit_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pages that each visit clicked on, in order: user_id, session_start, pages.

    A page that directly follows itself counts once.  Visits without clicks have
    no row.
    """
    clicks = read_table(spark, source_dir, "click_log").where("user_id IS NOT NULL").select("event_id", "user_id", "ts", cut_query(F.col("page_url")).alias("page"))
    visits = user_sessions(spark, source_dir).select("user_id", "session_start", F.lit(0).alias("_one"))
    placed = latest_before(distinct_events(clicks), visits, "user_id", "ts", "session_start", "_one", ["session_start"])
    ordered = placed.groupBy("user_id", "session_start").agg(F.array_sort(F.collect_list(F.struct("ts", "event_id", "page")))["page"].alias("_all"))
    moved_on = F.filter("_all", lambda page, k: ~page.eqNullSafe(F.get("_all", k - 1)))
    return ordered.select("user_id", "session_start", moved_on.alias("pages"))


def click_path_patterns(spark: SparkSession, source_dir: str, share: float = 0.01, least: int = 2) -> DataFrame:
    """Sequences of two or more pages that many visits follow, other pages in between allowed.

    Only visits to two or more pages count.  Patterns grow page by page from the
    frequent ones (PrefixSpan), so no sequence that reaches both limits is missed,
    however long it is.
    """
    ensure_checkpoint_dir(spark)
    paths = visit_paths(spark, source_dir).where(F.size("pages") >= 2).select(F.transform("pages", lambda page: F.array(page)).alias("sequence")).checkpoint()
    total = paths.count()
    support = max(share, least / max(total, 1)) * (1 - 1e-9)
    miner = PrefixSpan(minSupport=min(support, 1.0), maxPatternLength=MOST_PAGES)
    found = miner.findFrequentSequentialPatterns(paths).where(F.size("sequence") >= 2)
    return found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("visits"), (F.col("freq") / F.lit(total)).alias("share"))


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

_ALL_LOGS = """
SELECT 'click_log' AS log, event_id, user_id, ts, received_at FROM click_log
UNION ALL SELECT 'viewport_log', event_id, user_id, ts, received_at FROM viewport_log
UNION ALL SELECT 'touch_log', event_id, user_id, ts, received_at FROM touch_log
UNION ALL SELECT 'panel_log', event_id, user_id, ts, received_at FROM panel_log
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS ({_ALL_LOGS})
SELECT log, CAST(timezone('UTC', ts) AS DATE) AS event_date, count(*)::BIGINT AS rows,
       count(DISTINCT event_id)::BIGINT AS events, (count(*) - count(DISTINCT event_id))::BIGINT AS copies,
       count(DISTINCT CASE WHEN epoch_us(received_at) - epoch_us(ts) > 600000000 THEN event_id END)::BIGINT AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM l GROUP BY 1, 2
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT log, event_id, user_id, CAST(timezone('UTC', ts) AS DATE) AS event_date
           FROM ({_ALL_LOGS}) WHERE user_id IS NOT NULL)
SELECT user_id, event_date,
       count(*) FILTER (WHERE log = 'click_log')::BIGINT AS clicks,
       count(*) FILTER (WHERE log = 'viewport_log')::BIGINT AS viewports,
       count(*) FILTER (WHERE log = 'touch_log')::BIGINT AS touches,
       count(*) FILTER (WHERE log = 'panel_log')::BIGINT AS panel_events
FROM d GROUP BY 1, 2
"""

USER_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT log, event_id, user_id, ts FROM ({_ALL_LOGS}) WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, log, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, log, event_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE log = 'click_log')::BIGINT AS clicks
FROM s GROUP BY user_id, sid
"""

VISIT_TABLE_SQL = """
WITH d AS (SELECT DISTINCT 'c' AS log, event_id, user_id, ts, split_part(page_url, '?', 1) AS page, NULL::INT AS width FROM click_log
           UNION SELECT 'v', event_id, user_id, ts, NULL, width FROM viewport_log
           UNION SELECT 't', event_id, user_id, ts, NULL, NULL FROM touch_log
           UNION SELECT 'p', event_id, user_id, ts, NULL, NULL FROM panel_log
           UNION SELECT 's', submission_id, user_id, submitted_at, NULL, NULL FROM form_submissions),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000)::INT AS broke FROM d WHERE user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, log, event_id)),
v AS (SELECT *, sum(coalesce(broke, 0)) OVER (PARTITION BY user_id ORDER BY ts, log, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM g),
t AS (SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end,
             arg_min(page, (ts, event_id)) FILTER (log = 'c') AS landing_url, arg_max(page, (ts, event_id)) FILTER (log = 'c') AS exit_url,
             arg_min(width, (ts, event_id)) FILTER (width IS NOT NULL) AS width,
             count(*) FILTER (log = 'c')::BIGINT AS clicks, count(*) FILTER (log = 's')::BIGINT AS submissions
      FROM v GROUP BY user_id, visit)
SELECT user_id, visit_start, visit_end, landing_url, exit_url, b.band, clicks, submissions
FROM t LEFT JOIN width_bands b ON t.width >= coalesce(b.lo, t.width) AND t.width <= coalesce(b.hi, t.width)
"""
