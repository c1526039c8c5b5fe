"""Allow and block rules for urls, looked up by their rarest literal token.

A rule is a pattern over ``host`` + ``path``: ``||`` at its start ties it to a
host and all its subdomains, ``*`` stands for any characters, all else is
literal.  Each rule is filed under the literal token that the fewest urls
hold.  A url fetches the rules filed under its own tokens, and only those run
their regular expression.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    pattern: str
    action: str
    #: Among the rules that fit a url, the highest rank wins, then the longest pattern.
    rank: int = 0

    @property
    def regex(self) -> str:
        tied = self.pattern.startswith("||")
        body = ".*".join(re.escape(part) for part in self.pattern.removeprefix("||").split("*"))
        return "(?s)" + (r"^(?:[^/]*\.)?" if tied else "") + body

    @property
    def tokens(self) -> list[str]:
        """Runs of letters and digits that every fitting url holds between other characters."""
        text = self.pattern.lower()
        return [m[0] for m in re.finditer(r"[a-z0-9]+", text) if m.start() and text[m.start() - 1] != "*" and text[m.end() : m.end() + 1] not in ("", "*")]


#: Sections of hosts that were reviewed by hand.
REVIEWED = (
    Rule("||org/", "allow", 1),
    Rule("||example.org/es/", "block", 1),
    Rule("||example.org/en/1", "block", 1),
    Rule("||com/fr/", "allow", 1),
    Rule("||com/de/", "block", 1),
)
#: Words in host names or paths that mark gambling, adult and pharmacy spam.
SPAM = tuple(
    Rule(f"{left}{word}{right}", "block")
    for word in ("free-bets", "casino", "poker", "betting", "xxx", "porn", "viagra", "payday-loans", "cheap-pills")
    for left, right in (("||", "."), (".", "."), ("-", "."), ("/", "/"))
)

_LOWER = (string.ascii_uppercase, string.ascii_lowercase)
_ENTRY = "array<array<struct<token:string,regex:string,pattern:string,action:string,rank:int,length:int>>>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(place: Column) -> Column:
    return F.array_distinct(F.split(F.translate(place, *_LOWER), "[^a-z0-9]+"))


def token_counts(urls: DataFrame, column: str, rules: Sequence[Rule]) -> dict[str, int]:
    """How many urls hold each token that a rule names; one row per such token comes back."""
    named = sorted({token for rule in rules for token in rule.tokens})
    place = F.concat(host_of(urls[column]), path_of(urls[column]))
    held = urls.select(F.explode(F.array_intersect(_tokens(place), F.from_json(F.lit(json.dumps(named)), "array<string>"))).alias("token"))
    return {row["token"]: row["count"] for row in held.groupBy("token").count().toLocalIterator()}


def rule_index(rules: Sequence[Rule], counts: dict[str, int]) -> tuple[Column, list[dict]]:
    """Hash buckets of rules by rarest token, and the rules without any token, which every url runs."""
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    loose = []
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        entry = {"token": token, "regex": rule.regex, "pattern": rule.pattern, "action": rule.action, "rank": rule.rank, "length": len(rule.pattern)}
        (buckets[zlib.crc32(token.encode()) % len(buckets)] if token else loose).append(entry)
    return F.from_json(F.lit(json.dumps(buckets)), _ENTRY), loose


def judge_urls(urls: DataFrame, rules: Sequence[Rule], column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``pattern`` (of the winning rule, or null) and ``verdict``; such input columns are replaced.

    A null url, or one without ``://``, has an empty host and path and gets the
    default verdict.  Every row is judged on its own, so repeated rows repeat
    their verdict and no row is moved between tasks.
    """
    index, loose = rule_index(rules, token_counts(urls, column, rules))
    url = urls[column]
    place = F.concat(host_of(url), path_of(url))
    size = 2 * len(rules) + 1

    def filed(token: Column) -> Column:
        return F.filter(index[F.pmod(F.crc32(token.cast("binary")), F.lit(size)).cast("int")], lambda rule: rule["token"] == token)

    fetched = F.flatten(F.transform(_tokens(place), filed))
    if loose:
        fetched = F.concat(fetched, F.from_json(F.lit(json.dumps([loose])), _ENTRY)[0])
    fitting = F.filter(fetched, lambda rule: F.regexp_like(place, rule["regex"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(rule["rank"], rule["length"], rule["pattern"], rule["action"])))
    kept = [name for name in urls.columns if name.lower() not in ("host", "path", "pattern", "verdict")]
    judged = urls.select(*(urls[name] for name in kept), host_of(url).alias("host"), path_of(url).alias("path"), best.alias("verdict"))
    return judged.withColumns({"pattern": F.col("verdict")["pattern"], "verdict": F.coalesce(F.col("verdict")["action"], F.lit(default))})


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the url of every page; ``rule`` names the reviewed section that decided, if one did."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    reviewed = F.col("pattern").isin([rule.pattern for rule in REVIEWED])
    return judge_urls(pages, REVIEWED + SPAM).select(
        "page_id", "host", "path", F.when(reviewed, F.ltrim(F.col("pattern"), F.lit("|"))).alias("rule"), "verdict", F.col("pattern").alias("matched_pattern")
    )
