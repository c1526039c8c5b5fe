"""Viewport-width reports: band tags, filters, shares, dwell time, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.bands import OPS, band_of, band_rank_expr, condition, load_bands, media_query, written_condition
from sitelens.functions.time import seconds_between, time_split, utc_date
from sitelens.functions.urls import host_of_url
from sitelens.operators.asof import latest_before
from sitelens.operators.bands import band_filter, band_in_force, band_transitions
from sitelens.operators.common import distinct_events
from sitelens.operators.sequence import prepare_events, sequence_scan
from sitelens.sources import read_table
from sitelens.storage import job_dir, write_snapshot

DWELL_CAP_SECONDS = 1800


def _viewports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "viewport_log").select("event_id", "user_id", "ts", "width")


def _bands(spark: SparkSession, source_dir: str):
    return load_bands(read_table(spark, source_dir, "width_bands"))


def viewport_band_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct visitors per width band (null band for null widths)."""
    bands = _bands(spark, source_dir)
    events = distinct_events(_viewports(spark, source_dir))
    tagged = events.select("event_id", "user_id", band_of(F.col("width"), bands).alias("band"))
    return tagged.groupBy("band").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


def band_assign_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct viewport event with the band containing its width."""
    bands = _bands(spark, source_dir)
    events = distinct_events(_viewports(spark, source_dir))
    return events.select("event_id", "user_id", "ts", "width", band_of(F.col("width"), bands).alias("band"))


def band_filter_events(spark: SparkSession, source_dir: str, op: str = ">", band: str = "medium") -> DataFrame:
    """Distinct viewport events whose width satisfies ``op`` against ``band``."""
    bands = _bands(spark, source_dir)
    kept = band_filter(_viewports(spark, source_dir), "width", bands, op, band)
    return distinct_events(kept)


def band_condition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events matching each of the six operators for each band (zeros kept).

    One scan and one global aggregation with a partial per task: every
    (band, op) count is a conditional count over the same rows.
    """
    bands = _bands(spark, source_dir)
    events = distinct_events(_viewports(spark, source_dir)).select("width")
    v = F.col("width")
    cells = [(b.name, op) for b in bands for op in OPS]
    aggs = [F.count(F.when(condition(v, b, op), 1)).alias(f"c{i}") for i, (b, op) in enumerate((b, op) for b in bands for op in OPS)]
    totals = events.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("band"), F.lit(op).alias("op"), F.col(f"c{i}").cast("long").alias("events"))
            for i, (name, op) in enumerate(cells)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def media_query_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSS media query text for every band and operator."""
    bands = read_table(spark, source_dir, "width_bands")
    ops = F.array(*[F.lit(op) for op in OPS])
    per_op = bands.select("band", "lo", "hi", F.explode(ops).alias("op"))
    return per_op.select("band", "op", media_query(F.col("op"), F.col("lo"), F.col("hi")).alias("media"))


def band_daily_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and band: distinct events and their share of the day."""
    bands = _bands(spark, source_dir)
    events = distinct_events(_viewports(spark, source_dir).filter(F.col("width").isNotNull()))
    counts = events.groupBy(utc_date(F.col("ts")).alias("event_date"), band_of(F.col("width"), bands).alias("band")).agg(
        F.count(F.lit(1)).alias("events")
    )
    day_total = F.sum("events").over(Window.partitionBy("event_date"))
    return counts.select("event_date", "band", "events", (F.col("events") / day_total).alias("share"))


def band_primary_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visitor's most frequent band (ties to the band with the larger upper end)."""
    bands = _bands(spark, source_dir)
    events = distinct_events(
        _viewports(spark, source_dir).filter(F.col("user_id").isNotNull() & F.col("width").isNotNull())
    )
    counts = events.groupBy("user_id", band_of(F.col("width"), bands).alias("band")).agg(
        F.count(F.lit(1)).alias("events")
    )
    # At most one row per (user, band): the per-user window holds a handful of rows.
    w = Window.partitionBy("user_id")
    ranked = counts.withColumn("_total", F.sum("events").over(w)).withColumn(
        "_rn",
        F.row_number().over(w.orderBy(F.col("events").desc(), band_rank_expr(F.col("band"), bands).desc())),
    )
    return ranked.filter("_rn = 1").select(
        "user_id", "band", "events", (F.col("events") / F.col("_total")).alias("share")
    )


def band_dwell_time(spark: SparkSession, source_dir: str, split_seconds: int = 600) -> DataFrame:
    """Seconds each visitor's viewport stays in each band (gaps capped at 30 min)."""
    bands = _bands(spark, source_dir)
    kept = _viewports(spark, source_dir).filter(F.col("user_id").isNotNull() & F.col("width").isNotNull())
    prepared = prepare_events(kept, ["user_id"], time_split(F.col("ts"), split_seconds))
    scanned = sequence_scan(prepared, ["user_id"], ["ts", "event_id"], "_split", {"_next_ts": ("next", F.col("ts"))})
    held = F.when(
        F.col("_next_ts").isNotNull(),
        F.least(seconds_between(F.col("ts"), F.col("_next_ts")), F.lit(float(DWELL_CAP_SECONDS))),
    ).otherwise(F.lit(0.0))
    return scanned.groupBy("user_id", band_of(F.col("width"), bands).alias("band")).agg(
        F.coalesce(F.sum(held), F.lit(0.0)).alias("seconds"), F.count(F.lit(1)).alias("events")
    )


def band_transition_events(spark: SparkSession, source_dir: str, op: str = ">", band: str = "medium") -> DataFrame:
    """Viewport events where a visitor enters or leaves the band condition."""
    bands = _bands(spark, source_dir)
    out = band_transitions(_viewports(spark, source_dir), "user_id", "width", bands, op, band)
    return out.select("user_id", "event_id", "ts", "width", "edge")


def band_transition_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and edge: transitions and distinct visitors crossing."""
    trans = band_transition_events(spark, source_dir)
    return trans.groupBy(utc_date(F.col("ts")).alias("event_date"), "edge").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_id").alias("users")
    )


def viewport_width_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 widths per band (rank error at most 1/accuracy)."""
    bands = _bands(spark, source_dir)
    events = distinct_events(_viewports(spark, source_dir).filter(F.col("width").isNotNull()))
    q = F.percentile_approx("width", [0.5, 0.9, 0.99], accuracy)
    return events.groupBy(band_of(F.col("width"), bands).alias("band")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    ).select(
        "band", "events", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def site_band_events(spark: SparkSession, source_dir: str, history: DataFrame) -> DataFrame:
    """Viewport events with their site and the band that it used at that time.

    The site is that of the page the visitor last clicked on; it is null, like
    the band, for anonymous visitors and those who had not clicked before.
    ``history`` holds the versions of every site's bands, see ``band_in_force``.
    """
    clicks = distinct_events(read_table(spark, source_dir, "click_log").select("event_id", "user_id", "ts", "page_url"))
    clicks = clicks.select("user_id", F.col("event_id").alias("click_id"), F.col("ts").alias("clicked_at"), host_of_url(F.col("page_url")).alias("site"))
    events = distinct_events(read_table(spark, source_dir, "viewport_log").select("event_id", "user_id", "ts", "width"))
    placed = latest_before(events, clicks, "user_id", "ts", "clicked_at", "click_id", ["site"])
    return band_in_force(placed, "width", "site", "ts", history).select("event_id", "user_id", "site", "ts", "width", "band")


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

_BAND_JOIN = (
    "LEFT JOIN width_bands b ON ev.width IS NOT NULL AND (b.lo IS NULL OR ev.width >= b.lo) "
    "AND (b.hi IS NULL OR ev.width <= b.hi)"
)

VIEWPORT_BAND_REPORT_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, user_id, width FROM viewport_log)
SELECT b.band, count(*)::BIGINT AS events, count(DISTINCT ev.user_id)::BIGINT AS users
FROM ev {_BAND_JOIN} GROUP BY b.band
"""

BAND_ASSIGN_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, user_id, ts, width FROM viewport_log)
SELECT ev.event_id, ev.user_id, ev.ts, ev.width, b.band FROM ev {_BAND_JOIN}
"""

BAND_FILTER_ABOVE_MEDIUM_SQL = """
SELECT DISTINCT event_id, user_id, ts, width FROM viewport_log
WHERE width >= (SELECT hi + 1 FROM width_bands WHERE band = 'medium')
"""

BAND_CONDITION_MATRIX_SQL = """
WITH ev AS (SELECT DISTINCT event_id, width FROM viewport_log WHERE width IS NOT NULL),
ops AS (SELECT unnest(['>=', '<=', '>', '<', '!', '=']) AS op)
SELECT b.band, o.op, count(ev.event_id)::BIGINT AS events
FROM width_bands b CROSS JOIN ops o LEFT JOIN ev ON CASE o.op
  WHEN '>=' THEN b.lo IS NULL OR ev.width >= b.lo
  WHEN '<=' THEN b.hi IS NULL OR ev.width <= b.hi
  WHEN '>' THEN b.hi IS NOT NULL AND ev.width >= b.hi + 1
  WHEN '<' THEN b.lo IS NOT NULL AND ev.width <= b.lo - 1
  WHEN '!' THEN (b.lo IS NOT NULL AND ev.width <= b.lo - 1) OR (b.hi IS NOT NULL AND ev.width >= b.hi + 1)
  ELSE (b.lo IS NULL OR ev.width >= b.lo) AND (b.hi IS NULL OR ev.width <= b.hi) END
GROUP BY b.band, o.op
"""

MEDIA_QUERY_TEXT_SQL = """
WITH ops AS (SELECT unnest(['>=', '<=', '>', '<', '!', '=']) AS op)
SELECT band, op, CASE op
  WHEN '>=' THEN CASE WHEN lo IS NULL THEN 'screen' ELSE 'screen and (min-width: ' || lo || 'px)' END
  WHEN '<=' THEN CASE WHEN hi IS NULL THEN 'screen' ELSE 'screen and (max-width: ' || hi || 'px)' END
  WHEN '>' THEN CASE WHEN hi IS NULL THEN 'screen and (max-width: -1px)' ELSE 'screen and (min-width: ' || (hi + 1) || 'px)' END
  WHEN '<' THEN CASE WHEN lo IS NULL THEN 'screen and (max-width: -1px)' ELSE 'screen and (max-width: ' || (lo - 1) || 'px)' END
  WHEN '!' THEN CASE WHEN lo IS NULL THEN 'screen and (min-width: ' || (hi + 1) || 'px)'
                     WHEN hi IS NULL THEN 'screen and (max-width: ' || (lo - 1) || 'px)'
                     ELSE 'screen and (max-width: ' || (lo - 1) || 'px), screen and (min-width: ' || (hi + 1) || 'px)' END
  ELSE CASE WHEN lo IS NULL THEN 'screen and (max-width: ' || hi || 'px)'
            WHEN hi IS NULL THEN 'screen and (min-width: ' || lo || 'px)'
            ELSE 'screen and (min-width: ' || lo || 'px) and (max-width: ' || hi || 'px)' END END AS media
FROM width_bands CROSS JOIN ops
"""

BAND_DAILY_SHARE_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ts, width FROM viewport_log WHERE width IS NOT NULL),
t AS (SELECT CAST(timezone('UTC', ev.ts) AS DATE) AS event_date, b.band FROM ev {_BAND_JOIN})
SELECT event_date, band, count(*)::BIGINT AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM t GROUP BY event_date, band
"""

BAND_PRIMARY_PER_USER_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, user_id, width FROM viewport_log
            WHERE user_id IS NOT NULL AND width IS NOT NULL),
c AS (SELECT ev.user_id, b.band, b.hi, count(*) AS n FROM ev {_BAND_JOIN} GROUP BY 1, 2, 3),
r AS (SELECT *, sum(n) OVER (PARTITION BY user_id) AS tot,
             row_number() OVER (PARTITION BY user_id ORDER BY n DESC, hi DESC NULLS FIRST) AS rn FROM c)
SELECT user_id, band, n::BIGINT AS events, n / tot AS share FROM r WHERE rn = 1
"""

BAND_DWELL_TIME_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, user_id, ts, width FROM viewport_log
            WHERE user_id IS NOT NULL AND width IS NOT NULL),
s AS (SELECT ev.user_id, b.band, ev.ts,
             lead(ev.ts) OVER (PARTITION BY ev.user_id ORDER BY ev.ts, ev.event_id) AS nts
      FROM ev {_BAND_JOIN})
SELECT user_id, band,
       sum(CASE WHEN nts IS NULL THEN 0 ELSE least((epoch_us(nts) - epoch_us(ts)) / 1e6, 1800) END) AS seconds,
       count(*)::BIGINT AS events
FROM s GROUP BY user_id, band
"""

BAND_TRANSITIONS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, user_id, ts, width FROM viewport_log
            WHERE user_id IS NOT NULL AND width IS NOT NULL),
c AS (SELECT *, width >= (SELECT hi + 1 FROM width_bands WHERE band = 'medium') AS cond FROM ev),
l AS (SELECT *, coalesce(lag(cond) OVER (PARTITION BY user_id ORDER BY ts, event_id), false) AS prev FROM c)
SELECT user_id, event_id, ts, width, CASE WHEN cond THEN 'enter' ELSE 'leave' END AS edge
FROM l WHERE cond <> prev
"""

BAND_TRANSITION_DAILY_SQL = f"""
WITH t AS ({BAND_TRANSITIONS_SQL})
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, edge, count(*)::BIGINT AS transitions,
       count(DISTINCT user_id)::BIGINT AS users
FROM t GROUP BY 1, 2
"""


PLAUSIBLE_WIDTHS = (1, 9999)


def width_breakpoint_learning(spark: SparkSession, source_dir: str, k: int = 7, seed: int = 42) -> DataFrame:
    """Learn ``k`` width bands from observed viewport widths.

    Widths are first reduced to a histogram (one row per distinct width with
    its event count, computed with a partial aggregation), then clustered
    with Spark ML's weighted k-means in one dimension.  Band boundaries lie
    half way between neighbouring cluster centres, rounded down to whole
    pixels; the first band is open below and the last open above.  Junk
    widths (zero, negative, 10000 and more) don't shape the bands, but their
    events are counted in the open ones.

    Columns: band (``learned_1`` ... from narrow to wide), lo, hi, center,
    events, share, fixed_band (the fixed band holding the centre).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    fixed = _bands(spark, source_dir)
    lo_ok, hi_ok = PLAUSIBLE_WIDTHS
    events = distinct_events(_viewports(spark, source_dir)).filter(F.col("width").isNotNull())
    hist = events.filter(F.col("width").between(lo_ok, hi_ok)).groupBy("width").agg(F.count(F.lit(1)).cast("double").alias("n"))
    vec = VectorAssembler(inputCols=["width"], outputCol="features").transform(hist.withColumn("width", F.col("width").cast("double")))
    model = KMeans(k=k, seed=seed, weightCol="n", featuresCol="features", maxIter=100, tol=1e-6).fit(vec)
    centers = sorted(float(c[0]) for c in model.clusterCenters())
    cuts = [int((a + b) // 2) for a, b in zip(centers, centers[1:])]
    rows = []
    for i, c in enumerate(centers):
        lo = None if i == 0 else cuts[i - 1] + 1
        hi = None if i == len(centers) - 1 else cuts[i]
        rows.append((f"learned_{i + 1}", lo, hi, c))
    learned = spark.createDataFrame(rows, "band string, lo int, hi int, center double")
    from sitelens.functions.bands import Band

    learned_bands = [Band(name, lo, hi) for name, lo, hi, _c in rows]
    counts = events.groupBy(band_of(F.col("width").cast("int"), learned_bands).alias("band")).agg(
        F.count(F.lit(1)).alias("events")
    )
    total = F.sum("events").over(Window.partitionBy())
    return learned.join(counts, on="band", how="left").select(
        "band", "lo", "hi", "center", F.coalesce("events", F.lit(0)).alias("events"),
        (F.coalesce("events", F.lit(0)) / total).alias("share"),
        band_of(F.col("center"), fixed).alias("fixed_band"),
    )


def viewport_orientation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each visitor's viewports split between portrait and landscape, and how often the device was rotated.

    A square viewport is portrait, as in a browser's orientation query; one
    without a width is neither.  Anonymous events share the row without a visitor.
    """
    log = read_table(spark, source_dir, "viewport_log").select("event_id", "user_id", "width", "height", "trigger")
    portrait = F.col("height") >= F.col("width")
    counts = distinct_events(log).groupBy("user_id").agg(
        F.count(portrait).alias("events"), F.count_if(portrait).alias("portrait"), F.count_if(F.col("trigger") == "orientationchange").alias("rotations")
    )
    share = F.try_divide("portrait", "events")
    return counts.select("user_id", "events", share.alias("portrait_share"), F.try_divide(F.col("events") - F.col("portrait"), F.col("events")).alias("landscape_share"), "rotations")


VIEWPORT_ORIENTATION_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, width, height, "trigger" AS cause FROM viewport_log),
c AS (SELECT user_id, count(*) FILTER (width IS NOT NULL) AS events, count(*) FILTER (height >= width) AS portrait,
             count(*) FILTER (height < width) AS landscape, count(*) FILTER (cause = 'orientationchange') AS rotations
      FROM e GROUP BY user_id)
SELECT user_id, events, portrait::DOUBLE / nullif(events, 0) AS portrait_share,
       landscape::DOUBLE / nullif(events, 0) AS landscape_share, rotations
FROM c
"""


def parallax_audience_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and visitors that get the parallax background, and those for whom a dense display or a narrow viewport turns it off."""
    log = read_table(spark, source_dir, "viewport_log").select("event_id", "user_id", "width", "pixel_ratio")
    narrow = F.col("width") <= PARALLAX_OFF_WIDTH
    parallax = F.when(F.col("pixel_ratio") > 1, "off_density").when(narrow, "off_width").when(~narrow, "on")
    return distinct_events(log).groupBy(parallax.alias("parallax")).agg(F.count("*").alias("events"), F.countDistinct("user_id").alias("users"))


#: The widest viewport without the parallax background.
PARALLAX_OFF_WIDTH = 1280

PARALLAX_AUDIENCE_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, width, pixel_ratio FROM viewport_log)
SELECT CASE WHEN pixel_ratio > 1 THEN 'off_density' WHEN width IS NULL THEN NULL
            WHEN width <= 1280 THEN 'off_width' ELSE 'on' END AS parallax,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM e GROUP BY 1
"""


#: Conditions under which the site's stylesheets and scripts change the page.
RESPONSIVE_RULES = ("<=xxsmall", "<=xsmall", "<=small", "<=medium", "<=large", "<=xlarge", ">small", ">medium", ">large")


def responsive_rule_audience(spark: SparkSession, source_dir: str, conditions: Sequence[str] = RESPONSIVE_RULES) -> DataFrame:
    """Events and visitors that each responsive rule reaches, and how often it switches on or off.

    Conditions are written as in stylesheets.  All are judged in one scan of the
    events; a visitor starts outside every condition, and a rule that nobody
    meets has a row of zeros.
    """
    bands = _bands(spark, source_dir)
    viewports = _viewports(spark, source_dir).where("width IS NOT NULL").withColumn("_met", F.array(*[written_condition(F.col("width"), text, bands) for text in conditions]))
    known = prepare_events(viewports.where("user_id IS NOT NULL"), ["user_id"], time_split(F.col("ts"), 600))
    scanned = sequence_scan(known, ["user_id"], ["ts", "event_id"], "_split", {"_before": ("prev", F.col("_met"))}).select("user_id", "_met", "_before")
    anonymous = distinct_events(viewports.where("user_id IS NULL")).select("user_id", "_met", F.col("_met").alias("_before"))

    def change(k: Column, met: Column) -> Column:
        before = F.coalesce(F.get("_before", k), F.lit(False))
        return F.struct(k.alias("rule"), met.alias("met"), (met & ~before).alias("enter"), (before & ~met).alias("leave"))

    judged = scanned.unionByName(anonymous).select("user_id", F.inline(F.transform("_met", lambda met, k: change(k, met)))).where("met OR leave")
    per_user = judged.groupBy("rule", "user_id").agg(*[F.count_if(name).alias(name) for name in ("met", "enter", "leave")])
    counts = per_user.groupBy("rule").agg(
        F.sum("met").alias("events"), F.count(F.when(F.col("met") > 0, F.col("user_id"))).alias("users"), F.sum("enter").alias("enters"), F.sum("leave").alias("leaves")
    )
    rules = spark.createDataFrame(list(enumerate(conditions)), "rule int, condition string")
    return rules.join(counts, "rule", "left").select("condition", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("events", "users", "enters", "leaves")])


REACH_DAYS = (1, 7, 28)
#: 2**14 registers keep the relative standard error of an estimate at 0.8 %.
SKETCH_SIZE = 14


def visitor_sketches(viewports: DataFrame, bands: list) -> DataFrame:
    """One mergeable sketch of the visitors per UTC day and width band: event_date, band, visitors."""
    seen = viewports.where("user_id IS NOT NULL AND width IS NOT NULL").select(utc_date(F.col("ts")).alias("event_date"), band_of(F.col("width"), bands).alias("band"), "user_id")
    return seen.groupBy("event_date", "band").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("visitors"))


def visitors_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct visitors per band over the days from ``first`` to ``last``, from the sketches alone."""
    some = sketches.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return some.groupBy("band").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("users"))


def visitor_reach_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a sketch of the visitors per day and band; return the reach of the last 1, 7 and 28 days from them.

    A sketch has a fixed size however many visitors there are, and the union of
    two is the sketch of both days' visitors.  So any range of days can be
    answered without the logs (``visitors_between``).  Replayed events change
    nothing in a sketch.
    """
    out = out_dir or job_dir(spark, "visitor_reach", source_dir)
    path = write_snapshot(visitor_sketches(_viewports(spark, source_dir), _bands(spark, source_dir)), f"{out}/sketches")
    sketches = spark.read.parquet(path)
    reported = sketches.select("event_date", "band")
    # Each day's sketch counts for the days after it too, as far as the longest range goes.
    ahead = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(max(REACH_DAYS) - 1))).alias("age"), F.col("event_date").alias("day"), F.col("band").alias("_band"), "visitors")
    ahead = ahead.withColumn("_date", F.date_add("day", F.col("age")))
    joined = reported.join(ahead, (F.col("event_date") == F.col("_date")) & F.col("band").eqNullSafe(F.col("_band")))
    reach = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("visitors")))).cast("double").alias(f"users_{days}d") for days in REACH_DAYS]
    return joined.groupBy("event_date", "band").agg(*reach)


RESPONSIVE_RULES_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts, width FROM viewport_log WHERE width IS NOT NULL),
r(condition, up, edge) AS (VALUES ('<=xxsmall', false, 360), ('<=xsmall', false, 480), ('<=small', false, 736), ('<=medium', false, 980),
                                  ('<=large', false, 1280), ('<=xlarge', false, 1680), ('>small', true, 736), ('>medium', true, 980), ('>large', true, 1280)),
m AS (SELECT condition, user_id, ts, event_id, (width > edge) = up AS met FROM e, r),
l AS (SELECT *, user_id IS NOT NULL AND met <> coalesce(lag(met) OVER (PARTITION BY condition, user_id ORDER BY ts, event_id), false) AS turned FROM m)
SELECT condition, count(*) FILTER (met)::BIGINT AS events, count(DISTINCT user_id) FILTER (met)::BIGINT AS users,
       count(*) FILTER (turned AND met)::BIGINT AS enters, count(*) FILTER (turned AND NOT met)::BIGINT AS leaves
FROM l GROUP BY 1
"""

VISITOR_REACH_EXACT_SQL = """
WITH e AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, b.band, user_id
           FROM viewport_log v JOIN width_bands b ON v.width >= coalesce(b.lo, v.width) AND v.width <= coalesce(b.hi, v.width)
           WHERE user_id IS NOT NULL),
d AS (SELECT DISTINCT day AS event_date, band FROM e)
SELECT d.event_date, d.band, count(DISTINCT user_id) FILTER (day = d.event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > d.event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM d JOIN e ON e.band = d.band AND e.day <= d.event_date AND e.day > d.event_date - 28 GROUP BY 1, 2
"""
