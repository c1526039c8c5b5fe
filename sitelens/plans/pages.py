"""Crawled-page reports and jobs: fetch history, menus, link graphs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.time import time_split, utc_date
from sitelens.functions.text import plain_text
from sitelens.functions.urls import external_host, host_of_url, internal_target
from sitelens.operators.common import distinct_events
from sitelens.operators.graph import bfs_distances, page_rank
from sitelens.operators.links import (
    good_fetch,
    good_pages,
    latest_fetches,
    latest_good_links,
    latest_good_pages,
    link_rows,
    links_in,
    nav_links,
    nav_menu,
    with_menus,
)
from sitelens.operators.menu_changes import menu_difference
from sitelens.operators.sequence import sequence_scan
from sitelens.sources import read_table
from sitelens.storage import ensure_checkpoint_dir, job_dir, read_snapshot, write_checked, write_snapshot

UPSERT_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
PANEL_ID = "navPanel"
MENU_COLUMNS = ["url", "host", "page_id", "fetched_at", "n_links", "menu_html"]


def _pages(spark, source_dir):
    return read_table(spark, source_dir, "site_pages")


def page_latest_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per url: fetch count, latest fetch (id, status, time) and latest good fetch."""
    pages = _pages(spark, source_dir)
    order = F.struct("fetched_at", "page_id")
    good = good_fetch(F.col("html"), F.col("http_status"))
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by(F.struct("host", "page_id", "http_status", "fetched_at"), order).alias("l"),
        F.max_by("page_id", F.when(good, order)).alias("last_good_page_id"),
    ).select(
        "url", F.col("l.host").alias("host"), "fetches", F.col("l.page_id").alias("latest_page_id"),
        F.col("l.http_status").alias("latest_status"), F.col("l.fetched_at").alias("latest_fetched_at"),
        "last_good_page_id",
    )


def validate_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with ``reason`` (null when valid) and ingest columns."""
    url_ok = F.startswith(F.col("url"), F.concat(F.lit("https://"), F.col("host"), F.lit("/")))
    reason = (
        F.when(~F.coalesce(url_ok, F.lit(False)), F.lit("bad_url"))
        .when((F.col("http_status") < 100) | (F.col("http_status") > 599), F.lit("bad_status"))
        .when((F.col("http_status") == 200) & (F.col("html").isNull() | (F.col("html") == "")), F.lit("empty_body"))
    )
    return pages.select(
        "page_id", "url", "host", "fetched_at", "http_status", "html",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        F.length("html").alias("html_chars"),
        reason.alias("reason"),
    )


def page_fetch_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid fetches and, to quarantine, invalid ones, both partitioned by fetch_date, in one pass."""
    out = out_dir or job_dir(spark, "page_fetches", source_dir)
    checked = validate_fetches(_pages(spark, source_dir))
    path = write_checked(checked, out, "fetches", ["fetch_date"])
    return spark.read.parquet(path).select(
        "page_id", "url", "host", "fetched_at", "http_status", "html", "fetch_date", F.col("html_chars").cast("int")
    )


def nav_links_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Navigation links of every fetch."""
    return nav_links(_pages(spark, source_dir))


def nav_menu_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat menu markup of every fetch with navigation links."""
    return nav_menu(nav_links(_pages(spark, source_dir))).select("page_id", "n_links", "menu_html")


def current_menus(pages: DataFrame) -> DataFrame:
    """Menu of every url from its latest good fetch (columns of the menu table)."""
    return with_menus(latest_good_pages(pages)).select(*MENU_COLUMNS)


def nav_menu_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the menu table keyed by url (a new committed snapshot) and return it."""
    out = out_dir or job_dir(spark, "menus", source_dir)
    path = write_snapshot(current_menus(_pages(spark, source_dir)), f"{out}/menus")
    return spark.read.parquet(path).select(*MENU_COLUMNS)


def merge_menus(current: DataFrame, batch_menus: DataFrame) -> DataFrame:
    """Upsert by url: a batch row replaces the current one when it is newer."""
    cur = current.select(*MENU_COLUMNS).withColumn("_src", F.lit(0))
    new = batch_menus.select(*MENU_COLUMNS).withColumn("_src", F.lit(1))
    both = cur.unionByName(new)
    pick = F.max_by(F.struct(*MENU_COLUMNS), F.struct("fetched_at", "page_id", "_src"))
    return both.groupBy("url").agg(pick.alias("m")).select("m.*")


def nav_menu_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Merge menus of fetches at or after ``cutoff`` into the menu table.

    The table is first built from fetches before the cutoff when it does not
    exist.  Only good fetches of the batch can change a row, and a row changes
    only when the batch fetch is newer, so applying a batch twice is a no-op.
    The cutoff reached is recorded next to the table.
    """
    out = out_dir or job_dir(spark, "menus_incremental", source_dir)
    pages = _pages(spark, source_dir)
    cut = F.lit(cutoff)
    current = read_snapshot(spark, f"{out}/menus")
    if current is None:
        write_snapshot(current_menus(pages.filter(F.col("fetched_at") < cut)), f"{out}/menus")
        current = read_snapshot(spark, f"{out}/menus")
    batch = current_menus(pages.filter(F.col("fetched_at") >= cut))
    merged = merge_menus(current, batch)
    path = write_snapshot(merged, f"{out}/menus")
    reached = batch.agg(F.max("fetched_at").alias("reached")).select(F.lit(cutoff).alias("cutoff"), "reached")
    write_snapshot(reached, f"{out}/cutoffs")
    return spark.read.parquet(path).select(*MENU_COLUMNS)


def changed_menus(fetches: DataFrame, split_seconds: int = 7 * 86_400) -> DataFrame:
    """Of good fetches with their links, those whose menu differs from the previous one of the url."""
    menus = with_menus(fetches).withColumn(
        "_split", time_split(F.col("fetched_at"), split_seconds)
    )
    prev = F.struct(F.col("page_id").alias("page_id"), F.col("n_links").alias("n"), F.sha2("menu_html", 256).alias("h"))
    scanned = sequence_scan(menus.withColumn("_h", F.sha2("menu_html", 256)), ["url"], ["fetched_at", "page_id"], "_split",
                            {"_prev": ("prev", prev)})
    return scanned.filter(F.col("_prev").isNotNull() & (F.col("_prev.h") != F.col("_h"))).select(
        "url", F.col("_prev.page_id").alias("prev_page_id"), "page_id", "fetched_at",
        F.col("_prev.n").alias("n_links_before"), F.col("n_links").alias("n_links_after"),
    )


def nav_menu_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good fetches whose menu differs from the previous good fetch of the url."""
    return changed_menus(good_pages(_pages(spark, source_dir)))


def compared_menus(fetches: DataFrame) -> DataFrame:
    """What changed in each changed menu, from stored fetches with their links."""
    # The files are much smaller than the links in them, so Spark would take them for small enough to broadcast.
    links = fetches.select("page_id", "links").hint("merge")
    changes = changed_menus(fetches).select("url", "prev_page_id", "page_id")
    pairs = changes.join(links.withColumnRenamed("links", "after"), "page_id").join(
        links.select(F.col("page_id").alias("prev_page_id"), F.col("links").alias("before")), "prev_page_id"
    )
    return pairs.select("url", "prev_page_id", "page_id", menu_difference(F.col("before"), F.col("after")).alias("d"))


def nav_menu_diff_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a change log of the menus: links added, removed, renamed and moved since the fetch before.

    The links of all good fetches are written first, so that every page is read
    once, for finding the changed menus and for comparing them.
    """
    out = out_dir or job_dir(spark, "menu_changes", source_dir)
    fetches = spark.read.parquet(write_snapshot(good_pages(_pages(spark, source_dir)), f"{out}/links"))
    compared = compared_menus(fetches)
    path = write_snapshot(compared.select("url", "prev_page_id", "page_id", "d.*"), f"{out}/changes")
    return spark.read.parquet(path).select("url", "prev_page_id", "page_id", "added", "removed", "renamed", "moved")


def nav_link_usage_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write how often visitors click each link of a site's current menus, also links nobody clicks.

    Clicks are counted per host and target before they meet the menus, so a
    popular link is one row in the join.
    """
    out = out_dir or job_dir(spark, "link_usage", source_dir)
    links = latest_good_links(_pages(spark, source_dir)).where(~F.coalesce("href", F.lit("")).isin("", "#", f"#{PANEL_ID}"))
    listed = links.groupBy("host", "href").agg(F.countDistinct("url").alias("pages"))
    clicks = distinct_events(read_table(spark, source_dir, "click_log").select("event_id", "user_id", "page_url", "href"))
    per_visitor = clicks.where("href IS NOT NULL").groupBy(host_of_url(F.col("page_url")).alias("host"), "href", "user_id").agg(F.count(F.lit(1)).alias("n"))
    used = per_visitor.groupBy("host", "href").agg(F.sum("n").alias("clicks"), F.count("user_id").alias("users"))
    zero = F.lit(0)
    usage = listed.join(used, ["host", "href"], "left").select("host", "href", "pages", F.coalesce("clicks", zero).alias("clicks"), F.coalesce("users", zero).alias("users"))
    return spark.read.parquet(write_snapshot(usage, f"{out}/usage")).select("host", "href", "pages", "clicks", "users")


def nav_menu_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site: urls, distinct menus and urls sharing the most common menu."""
    menus = current_menus(_pages(spark, source_dir))
    per_variant = menus.groupBy("host", F.sha2("menu_html", 256).alias("_h")).agg(F.count(F.lit(1)).alias("n"))
    return per_variant.groupBy("host").agg(
        F.sum("n").alias("urls"), F.count(F.lit(1)).alias("variants"), F.max("n").alias("top_variant_urls")
    )


def nav_link_depth_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and pages per site and menu depth (latest good fetch per url)."""
    links = latest_good_links(_pages(spark, source_dir))
    return links.groupBy("host", "depth").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("url").alias("pages")
    )


def nav_external_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outside hosts each site's navigation links to, with new-window counts."""
    links = latest_good_links(_pages(spark, source_dir))
    ext = links.withColumn("external_host", external_host(F.col("href"))).filter(
        F.col("external_host").isNotNull() & (F.col("external_host") != F.lower(F.col("host")))
    )
    return ext.groupBy("host", "external_host").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("url").alias("pages"),
        F.count(F.when(F.col("target") == "_blank", 1)).alias("new_window_links"),
    )


def nav_broken_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internal nav links whose target was never crawled or last failed."""
    pages = _pages(spark, source_dir)
    links = latest_good_links(pages)
    targets = links.withColumn("target_url", internal_target(F.col("href"), F.col("host"))).filter(
        F.col("target_url").isNotNull()
    )
    status = latest_fetches(pages, good_only=False).select(
        F.col("url").alias("target_url"), F.col("http_status").alias("target_status")
    )
    return targets.join(status, on="target_url", how="left").filter(
        F.col("target_status").isNull() | (F.col("target_status") != 200)
    ).select("url", "page_id", "link_pos", "href", "target_url", "target_status")


def nav_anchor_text_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link targets labelled with two or more different texts within a site."""
    links = latest_good_links(_pages(spark, source_dir))
    norm = plain_text(F.col("text"))
    kept = links.filter(F.col("href").isNotNull() & (F.col("href") != "")).withColumn("_t", norm)
    return kept.groupBy("host", "href").agg(
        F.array_sort(F.collect_set("_t")).alias("texts"), F.count(F.lit(1)).alias("links")
    ).withColumn("n_texts", F.size("texts")).filter(F.col("n_texts") >= 2).select(
        "host", "href", "texts", "n_texts", "links"
    )


def nav_distinct_hrefs_approx(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hrefs per site over all fetches (HyperLogLog++)."""
    pages = _pages(spark, source_dir)
    links = link_rows(pages.select("host", links_in(F.col("html")).alias("links")))
    return links.groupBy("host").agg(F.approx_count_distinct("href", rsd).cast("double").alias("distinct_hrefs"))


def _link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (url, host) with a good fetch and distinct internal nav-link edges.

    Both come from one checkpoint: iterative algorithms read them many times,
    and the pages are parsed only once.
    """
    fetches = latest_good_pages(pages).select("url", "host", F.col("links.href").alias("hrefs")).checkpoint(eager=True)
    nodes = fetches.select(F.col("url").alias("node"), "host")
    edges = fetches.select("url", "host", F.explode("hrefs").alias("href")).select(
        F.col("url").alias("src"), internal_target(F.col("href"), F.col("host")).alias("dst")
    ).filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src"))).distinct().checkpoint(eager=True)
    return nodes, edges


def nav_link_graph_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of crawled urls over the internal navigation-link graph."""
    ensure_checkpoint_dir(spark)
    nodes, edges = _link_graph(_pages(spark, source_dir))
    node_ids = nodes.select("node")
    edges = edges.join(node_ids.withColumnRenamed("node", "dst"), on="dst", how="left_semi")
    ranks = page_rank(spark, node_ids, edges)
    in_links = edges.groupBy(F.col("dst").alias("node")).agg(F.countDistinct("src").alias("in_links"))
    return nodes.join(ranks, on="node").join(in_links, on="node", how="left").select(
        F.col("node").alias("url"), "host", "rank", F.coalesce(F.col("in_links"), F.lit(0)).alias("in_links")
    )


def nav_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Navigation clicks from the site's home page to every fetched url."""
    ensure_checkpoint_dir(spark)
    pages = _pages(spark, source_dir)
    nodes, edges = _link_graph(pages)
    roots = nodes.filter(F.col("node") == F.concat(F.lit("https://"), F.col("host"), F.lit("/")))
    dist = bfs_distances(spark, roots, edges)
    urls = pages.select("url", "host").dropDuplicates(["url"])
    return urls.join(dist.withColumnRenamed("node", "url"), on="url", how="left").select(
        "url", "host", F.col("dist").cast("int").alias("clicks")
    )


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

PAGE_LATEST_FETCH_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
                  count(*) OVER (PARTITION BY url) AS fetches FROM site_pages),
g AS (SELECT url, page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM site_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> '')
SELECT r.url, r.host, r.fetches::BIGINT AS fetches, r.page_id AS latest_page_id, r.http_status AS latest_status,
       r.fetched_at AS latest_fetched_at, g.page_id AS last_good_page_id
FROM r LEFT JOIN g ON g.url = r.url AND g.rn = 1 WHERE r.rn = 1
"""

PAGE_FETCH_INGEST_SQL = """
SELECT page_id, url, host, fetched_at, http_status, html, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
       length(html)::INT AS html_chars
FROM site_pages
WHERE starts_with(url, 'https://' || host || '/') AND http_status BETWEEN 100 AND 599
  AND NOT (http_status = 200 AND (html IS NULL OR html = ''))
"""


NEAR_DUPLICATE_MIN_SIMILARITY = 0.8


def _menu_tokens(links: DataFrame) -> DataFrame:
    """One token per distinct (depth, href, normalised text) link of a fetch."""
    text = F.trim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"\s+", " "))
    token = F.concat_ws("\u0001", F.col("depth").cast("string"), F.coalesce(F.col("href"), F.lit("\u0000")), text)
    return links.select("page_id", token.alias("token")).distinct()


def nav_menu_near_duplicates(spark: SparkSession, source_dir: str, min_similarity: float = NEAR_DUPLICATE_MIN_SIMILARITY) -> DataFrame:
    """Pages whose menu is nearly, but not exactly, a more common menu of their site.

    Template drift shows up as pages whose current menu (latest good fetch)
    differs slightly from one that more pages of the site share.  A site may
    have several templates, so all its different menus are compared, each pair
    once; a page has one row, with the template closest to it.  Similarity is the exact
    Jaccard index of the two sets of links, a link being (depth, href, text
    with white space collapsed); ``min_similarity`` is above 0.

    Two sets that similar share one of their rarest links, with enough others
    after it in both, so only menus that do are compared.  Links are numbered for
    that, since every compared pair is sent along with both sets.

    Columns: host, url, page_id, template_page_id, template_urls (pages
    sharing the template), similarity, links_added, links_missing.
    """
    ensure_checkpoint_dir(spark)
    # Links feed both the menus and the link tokens: parse the pages once.
    fetches = latest_good_pages(_pages(spark, source_dir)).checkpoint(eager=True)
    menus = with_menus(fetches).withColumn("_h", F.sha2("menu_html", 256))
    variants = menus.groupBy("host", "_h").agg(F.count(F.lit(1)).alias("_urls"), F.min("page_id").alias("page_id"))
    tokens = _menu_tokens(fetches.select("page_id", F.inline("links")))
    # A menu without links holds one empty token, so it equals others without links.
    links = variants.join(tokens, on="page_id", how="left").select("host", "_h", "_urls", "page_id", F.coalesce("token", F.lit("")).alias("token"))
    spread = links.groupBy("host", "token").agg(F.count(F.lit(1)).alias("_spread")).withColumn("_link", F.monotonically_increasing_id()).checkpoint(eager=True)
    sets = links.join(spread, on=["host", "token"]).groupBy("host", "_h", "_urls", "page_id").agg(
        F.sort_array(F.collect_list(F.struct("_spread", "_link"))).alias("_s")
    ).withColumn("_s", F.col("_s._link")).checkpoint(eager=True)
    size = F.size("_s")
    rarest = F.slice("_s", F.lit(1), size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1)
    keys = sets.select("host", "_h", "_urls", size.alias("_size"), F.posexplode(rarest).alias("_at", "_link"))
    one, other = keys.alias("a"), keys.alias("b")
    more_common = F.struct("b._urls", "a._h") > F.struct("a._urls", "b._h")
    most_common = F.least(F.col("a._size") - F.col("a._at"), F.col("b._size") - F.col("b._at"))
    enough = most_common >= (F.col("a._size") + F.col("b._size")) * (min_similarity / (1 + min_similarity)) - 1e-9
    pairs = one.join(other, on=["host", "_link"]).filter(more_common & enough).select("host", F.col("a._h").alias("_h"), F.col("b._h").alias("_th")).distinct()
    template = sets.select("host", F.col("_h").alias("_th"), F.col("page_id").alias("template_page_id"), F.col("_urls").alias("template_urls"), F.col("_s").alias("_t"))
    common = F.size(F.array_intersect("_s", "_t"))
    near = pairs.join(sets.select("host", "_h", "_s"), on=["host", "_h"]).join(template, on=["host", "_th"]).select(
        "host", "_h", "template_page_id", "template_urls", (common / (size + F.size("_t") - common)).alias("similarity"),
        (size - common).cast("long").alias("links_added"), (F.size("_t") - common).cast("long").alias("links_missing"),
    ).filter(F.col("similarity") >= min_similarity)
    found = ["template_page_id", "template_urls", "similarity", "links_added", "links_missing"]
    closest = F.max_by(F.struct(*found), F.struct("similarity", "template_urls", -F.col("template_page_id"))).alias("_near")
    near = near.groupBy("host", "_h").agg(closest).select("host", "_h", "_near.*")
    return menus.select("host", "_h", "url", "page_id").join(near, on=["host", "_h"]).select("host", "url", "page_id", *found)
