"""Navigation links and menus of crawled pages.

``nav_links`` is the corpus operator: it reads each page's HTML once inside a
Spark task, a few pages of an Arrow batch at a time, and emits one row per
anchor inside a ``<nav>``.  Everything after it (menus, link graphs, link
reports) is plain Spark SQL over the link rows.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import html_escape
from sitelens.workers import ship_package

LINKS_TYPE = "array<struct<link_pos:int,depth:int,href:string,target:string,text:string>>"
#: So many pages are held as Python objects at once; batches are larger.
PAGES_AT_ONCE = 64


def links_in(html: Column, container: str = "nav") -> Column:
    """Anchors inside ``container`` elements of a page, in document order, as an array.

    Null where the page never names the container; such pages do not reach Python.
    """
    ship_package()

    @F.arrow_udf(LINKS_TYPE)
    def read(pages: pa.Array) -> pa.Array:
        return links_of_pages(pages, container)

    return read(F.when(F.lower(html).contains(container.lower()), html))


def links_of_pages(pages: pa.Array, container: str) -> pa.Array:
    """The links of each page as an array of structs, empty for a null page."""
    from sitelens.functions.html import nav_links_of

    fields = {"link_pos": pa.int32(), "depth": pa.int32(), "href": pa.string(), "target": pa.string(), "text": pa.string()}
    kind = pa.list_(pa.struct(list(fields.items())))
    parts = []
    for first in range(0, len(pages), PAGES_AT_ONCE):
        found = [nav_links_of(page.as_py(), container) for page in pages.slice(first, PAGES_AT_ONCE)]
        ends = [0, *accumulate(map(len, found))]
        links = [(i, *link) for page in found for i, link in enumerate(page)]
        columns = zip(*links) if links else [()] * len(fields)
        values = [pa.array(column, of) for column, of in zip(columns, fields.values())]
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, list(fields)), type=kind))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def nav_links(pages: DataFrame, container: str = "nav") -> DataFrame:
    """One row per anchor inside a ``container`` element, in document order.

    Columns: page_id, link_pos (0-based), depth (enclosing ``<li>`` count
    minus one, at least 0), href and target (decoded, null when absent) and
    text (decoded, untrimmed).  Null, empty or container-free HTML gives no
    rows, and such pages are skipped before Python reads the rest.
    """
    named = pages.filter(F.lower("html").contains(container.lower()))
    return link_rows(named.select("page_id", links_in(F.col("html"), container).alias("links")))


def link_rows(fetches: DataFrame) -> DataFrame:
    """One row per entry of ``links``, next to the other columns.

    ``inline`` would make Spark add a filter on the array and read every page a
    second time for it; ``inline_outer`` gives a null row for pages without links.
    """
    others = [c for c in fetches.columns if c != "links"]
    return fetches.select(*others, F.inline_outer("links")).where("link_pos IS NOT NULL")


def render_link(depth: Column, href: Column, target: Column, text: Column) -> Column:
    """Menu markup of one link; empty or null target/href attributes are left out."""
    d = depth.cast("string")
    tgt = F.when(target.isNotNull() & (target != ""), F.concat(F.lit(' target="'), html_escape(target), F.lit('"')))
    hrf = F.when(href.isNotNull() & (href != ""), F.concat(F.lit(' href="'), html_escape(href), F.lit('"')))
    return F.concat(
        F.lit('<a class="link depth-'), d, F.lit('"'),
        F.coalesce(tgt, F.lit("")), F.coalesce(hrf, F.lit("")),
        F.lit('><span class="indent-'), d, F.lit('"></span>'),
        html_escape(F.coalesce(text, F.lit(""))), F.lit("</a>"),
    )


def nav_menu(links: DataFrame) -> DataFrame:
    """Fold each page's links, in link_pos order, into one markup string.

    Columns: page_id, n_links, menu_html.  Partial aggregation builds
    per-task fragments before the shuffle on page_id.
    """
    item = F.struct(F.col("link_pos"), render_link(F.col("depth"), F.col("href"), F.col("target"), F.col("text")).alias("m"))
    return links.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_links"),
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["m"]), "").alias("menu_html"),
    )


def good_fetch(html: Column, status: Column) -> Column:
    """A fetch is good when it returned 200 with a non-empty body."""
    return (status == 200) & html.isNotNull() & (F.length(html) > 0)


def latest_fetches(pages: DataFrame, good_only: bool) -> DataFrame:
    """Per url the latest fetch (largest fetched_at, then page_id).

    Columns: url, host, page_id, fetched_at, http_status.  With ``good_only``
    only good fetches are considered.  One aggregation with a map-side
    partial, so a url fetched very often is still reduced in every task.
    """
    src = pages
    if good_only:
        src = src.filter(good_fetch(F.col("html"), F.col("http_status")))
    latest = F.max_by(
        F.struct("page_id", "fetched_at", "http_status", "host"), F.struct("fetched_at", "page_id")
    )
    return src.groupBy("url").agg(latest.alias("l")).select(
        "url", "l.host", "l.page_id", "l.fetched_at", "l.http_status"
    )


def good_pages(pages: DataFrame, container: str = "nav") -> DataFrame:
    """Every good fetch with the array of its links: url, host, page_id, fetched_at, links."""
    good = pages.filter(good_fetch(F.col("html"), F.col("http_status")))
    return good.select("url", "host", "page_id", "fetched_at", links_in(F.col("html"), container).alias("links"))


def latest_good_pages(pages: DataFrame, container: str = "nav") -> DataFrame:
    """The latest good fetch of each url, as ``good_pages`` returns it.

    Page bodies are read once, where they lie; only their links are shuffled,
    and each task first reduces its own fetches to one per url.
    """
    row = F.struct("url", "host", "page_id", "fetched_at", "links")
    latest = F.max_by(row, F.struct("fetched_at", "page_id")).alias("latest")
    return good_pages(pages, container).groupBy("url").agg(latest).select("latest.*")


def latest_good_links(pages: DataFrame, container: str = "nav") -> DataFrame:
    """Links of each url's latest good fetch: url, host, page_id and the columns of a link."""
    return latest_good_pages(pages, container).select("url", "host", "page_id", "links").transform(link_rows)


def with_menus(fetches: DataFrame) -> DataFrame:
    """Replace the links of each fetch by n_links and menu_html (0 and '' without links)."""
    link = F.transform("links", lambda x: render_link(x["depth"], x["href"], x["target"], x["text"]))
    return fetches.select(
        "url", "host", "page_id", "fetched_at",
        F.coalesce(F.array_size("links"), F.lit(0)).alias("n_links"),
        F.coalesce(F.array_join(link, ""), F.lit("")).alias("menu_html"),
    )
