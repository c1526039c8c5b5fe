"""URL parts used by the click and page reports.

All helpers are JVM-side string expressions.  A site url has the form
``https://HOST/path``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host_of_url(url: Column) -> Column:
    """Text after ``https://`` up to the next ``/`` (the whole rest when none)."""
    rest = F.substring(url, 9, 1 << 30)
    return F.when(url.startswith("https://"), F.substring_index(rest, "/", 1))


def cut_query(url: Column) -> Column:
    """Everything before the first ``?``."""
    return F.substring_index(url, "?", 1)


def cut_query_and_fragment(url: Column) -> Column:
    """Everything before the first ``?`` or ``#``."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def internal_target(href: Column, host: Column) -> Column:
    """Target url of an internal link, or null for any other href.

    An href is internal when it starts with a single ``/`` (not ``//``) or with
    ``https://HOST/``; the target is ``https://HOST`` + path, cut at the first
    ``?`` or ``#``.
    """
    site = F.concat(F.lit("https://"), host)
    rooted = href.startswith("/") & ~href.startswith("//")
    absolute = F.startswith(href, F.concat(site, F.lit("/")))
    path = F.when(rooted, href).when(absolute, F.substring(href, F.length(site) + 1, 1 << 30))
    return F.when(rooted | absolute, cut_query_and_fragment(F.concat(site, path)))


def external_host(href: Column) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` href, else null.

    The host is the text after ``//`` up to the first ``/``, ``:``, ``?`` or ``#``.
    """
    lower = F.lower(href)
    after = F.when(lower.startswith("https://"), F.substring(href, 9, 1 << 30)).when(
        lower.startswith("http://"), F.substring(href, 8, 1 << 30)
    )
    return F.lower(F.regexp_extract(after, r"^([^/:?#]*)", 1))
