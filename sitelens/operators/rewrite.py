"""Ordered literal search-and-replace over a text column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.text import count_literal, replace_literal
from sitelens.workers import ship_package


def load_rules(rules: DataFrame, rule_set: str) -> list[tuple[int, int, str, str | None]]:
    """Rules ``(rule_id, seq, search, replacement)`` of one set, in seq order.

    Rules are configuration written by people, and become literals in the
    queries that use them.
    """
    rows = rules.filter(F.col("rule_set") == rule_set).select("rule_id", "seq", "search", "replacement").collect()
    out = sorted((r["seq"], r["rule_id"], r["search"], r["replacement"]) for r in rows)
    for _seq, rid, search, _rep in out:
        if not search:
            raise ValueError(f"rule {rid} has an empty search string")
    return [(rid, seq, search, rep) for seq, rid, search, rep in out]


def text_rewrite(df: DataFrame, col: str, rules: Sequence[tuple[str, str | None]], changed: str | None = "changed") -> DataFrame:
    """Rewrite ``col`` with the rules in order; optionally flag changed rows.

    Each rule replaces every occurrence of its search string, found left to
    right without overlap and without rescanning its own output; a ``None``
    replacement deletes.  Null texts stay null (and are not changed).  An
    ``array<string>`` column is rewritten element by element.
    """

    def apply(text):
        for search, replacement in rules:
            text = replace_literal(text, search, replacement)
        return text

    if isinstance(df.schema[col].dataType, T.ArrayType):
        out = F.transform(F.col(col), apply)
    else:
        out = apply(F.col(col))
    res = df.withColumn("_rewritten", out)
    if changed:
        res = res.withColumn(changed, F.coalesce(F.col("_rewritten") != F.col(col), F.lit(False)))
    return res.withColumn(col, F.col("_rewritten")).drop("_rewritten")


def _rewriter(rules: Sequence[tuple[str, str | None]]) -> Callable[[str], str]:
    """Function that applies the rules in order, but tries only those whose search string the text holds."""
    numbers = defaultdict(list)
    for number, (search, _) in enumerate(rules):
        numbers[search].append(number)
    searches = ahocorasick.Automaton()
    for search, same in numbers.items():
        searches.add_word(search, same)
    searches.make_automaton()
    around = max(map(len, numbers)) - 1

    def rewrite(text: str) -> str:
        known = {number for _, same in searches.iter(text) for number in same}
        waiting = sorted(known)
        while waiting:
            number = heappop(waiting)
            search, replacement = rules[number][0], rules[number][1] or ""
            pieces = text.split(search)
            text = replacement.join(pieces)
            # Only text that touches a replacement can hold a search string that was not there before.
            reach, at, spots = len(replacement) + around, 0, []
            for piece in pieces[:-1]:
                at += len(piece)
                spots.append(text[max(0, at - around) : at + reach])
                at += len(replacement)
            for spot in spots:
                for later in {n for _, same in searches.iter(spot) for n in same if n > number} - known:
                    known.add(later)
                    heappush(waiting, later)
        return text

    return rewrite


def text_rewrite_many(df: DataFrame, col: str, rules: Sequence[tuple[str, str | None]], changed: str = "changed") -> DataFrame:
    """``text_rewrite`` of a text column for thousands of rules, with the same result.

    One pass over a text finds the rules that can apply to it, so the cost
    grows with the text and its replacements rather than with the rules.  The
    rules, which people write, are sent to every task.
    """
    if not all(search for search, _ in rules):
        raise ValueError("a rule has an empty search string")
    ship_package()
    rules = list(rules)

    @F.pandas_udf("string")
    def rewritten(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rewrite = _rewriter(rules)
        for texts in batches:
            yield texts.map(rewrite, na_action="ignore")

    out = df.withColumn("_rewritten", rewritten(F.col(col)) if rules else F.col(col))
    return out.withColumn(changed, F.coalesce(F.col("_rewritten") != F.col(col), F.lit(False))).withColumn(col, F.col("_rewritten")).drop("_rewritten")


def rule_hits(df: DataFrame, col: str, rules: Sequence[tuple[int, int, str, str | None]]) -> DataFrame:
    """Replacements made by each rule when the rules run in order.

    Returns one row per rule: rule_id, seq, search, hits (summed over rows)
    and rows (rows with at least one hit).  A single pass computes every
    rule's count on the text as it stands when that rule applies.
    """
    text = F.col(col)
    counts = []
    for i, (_rid, _seq, search, replacement) in enumerate(rules):
        counts.append(count_literal(text, search).alias(f"_h{i}"))
        text = replace_literal(text, search, replacement)
    per_row = df.select(*counts)
    aggs = []
    for i in range(len(rules)):
        aggs.append(F.coalesce(F.sum(f"_h{i}"), F.lit(0)).alias(f"_s{i}"))
        aggs.append(F.count(F.when(F.col(f"_h{i}") > 0, 1)).alias(f"_n{i}"))
    totals = per_row.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(rid).cast("int").alias("rule_id"),
                F.lit(seq).cast("int").alias("seq"),
                F.lit(search).alias("search"),
                F.col(f"_s{i}").cast("long").alias("hits"),
                F.col(f"_n{i}").cast("long").alias("rows"),
            )
            for i, (rid, seq, search, _rep) in enumerate(rules)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")
