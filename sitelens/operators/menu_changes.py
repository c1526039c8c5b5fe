"""What changed between two menus: links added, removed, renamed and moved."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.functions.text import plain_text
from sitelens.workers import ship_package

DIFFERENCE = "added array<string>, removed array<string>, renamed array<string>, moved int"


def common_in_order(before: Sequence[str], after: Sequence[str]) -> int:
    """Length of the longest sequence that both lists hold in the same order.

    One row of the usual table of lengths is kept as the bits of a number, a
    zero wherever the length grows, so a step handles a whole row at once.
    """
    places: dict[str, int] = defaultdict(int)
    for k, item in enumerate(before):
        places[item] |= 1 << k
    full = (1 << len(before)) - 1
    row = full
    for item in after:
        held = row & places.get(item, 0)
        row = (row + held | row - held) & full
    return len(before) - row.bit_count()


def compare_menus(before: Sequence[tuple[str, str]], after: Sequence[tuple[str, str]]) -> tuple[list[str], list[str], list[str], int]:
    """Added, removed and renamed hrefs and the number of moved links, from two lists of (href, text)."""
    old, new = Counter(href for href, _ in before), Counter(href for href, _ in after)
    texts: dict[str, tuple[set, set]] = defaultdict(lambda: (set(), set()))
    for side, links in enumerate((before, after)):
        for href, text in links:
            texts[href][side].add(text)
    renamed = [href for href, (a, b) in texts.items() if a and b and a != b]
    moved = (old & new).total() - common_in_order([href for href, _ in before], [href for href, _ in after])
    return sorted((new - old).elements()), sorted((old - new).elements()), sorted(renamed), moved


def menu_difference(before: Column, after: Column) -> Column:
    """Struct (added, removed, renamed, moved) of two arrays of links.

    Links are the same if their hrefs are, a missing one being empty.  A link
    that occurs more often than before is listed as often as it was added.
    ``moved`` is the least number of common links that have to change places.
    A null array is an empty menu.
    """
    ship_package()

    @F.pandas_udf(DIFFERENCE)
    def compare(old_hrefs: pd.Series, old_texts: pd.Series, new_hrefs: pd.Series, new_texts: pd.Series) -> pd.DataFrame:
        rows = [compare_menus(list(zip(a, b)), list(zip(c, d))) for a, b, c, d in zip(old_hrefs, old_texts, new_hrefs, new_texts)]
        return pd.DataFrame(rows, columns=["added", "removed", "renamed", "moved"])

    def column(links: Column, value) -> Column:
        return F.coalesce(F.transform(links, value), F.array().cast("array<string>"))

    parts = []
    for links in (before, after):
        parts += [column(links, lambda x: F.coalesce(x["href"], F.lit(""))), column(links, lambda x: plain_text(F.coalesce(x["text"], F.lit(""))))]
    return compare(*parts)
