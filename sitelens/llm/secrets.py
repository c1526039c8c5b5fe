"""Secret scanning with a trigram index in front of the regular expressions.

Each rule's expression yields a Boolean query over trigrams that any match must
hold.  The index is partitioned by document: a trigram's posting is one bit of
every row, so intersecting postings is a bitwise AND where the text lies, and no
text is moved.  Only candidates run a rule's expression; rules without a
mandatory trigram scan every text.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as regex_parser
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    kind: str
    pattern: str
    #: The match counts if this group has at least ``least`` characters.
    group: int = 0
    least: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Published formats of private keys and service tokens.
FORMAT_RULES = (
    # The key may have encryption headers, and line breaks written as backslash escapes; its end line may be cut off.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\\rn]*Proc-Type: ?4,ENCRYPTED[\s\\rn]*DEK-Info: ?[A-Z0-9-]+,[0-9A-Fa-f]+)?"
        r"[A-Za-z0-9+/=\s\\]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("payment_key", r"sk_live_[A-Za-z0-9]{16,}"),
)
RULES = BASE_RULES + FORMAT_RULES

_MOST_STRINGS = 64
_BITS = 63


def _strings(op, value) -> set[str] | None:
    """All strings that this part of an expression can match, if they are few."""
    if op is kinds.LITERAL:
        return {chr(value).lower()}
    if op is kinds.IN and len(value) <= 8 and all(o is kinds.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is kinds.SUBPATTERN:
        return _joined(value[3])
    if op is kinds.BRANCH:
        parts = [_joined(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if op is kinds.MAX_REPEAT and value[1] == 1:
        part = _joined(value[2])
        return part if part is None or value[0] else part | {""}
    return None


def _joined(parts: Iterable) -> set[str] | None:
    found = {""}
    for op, value in parts:
        more = _strings(op, value)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that must all hold; a clause holds if all trigrams of one of its sets occur (in lower case)."""
    clauses, run = [], {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            clauses.append(sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}, key=sorted))

    for op, value in regex_parser.parse(pattern):
        more = _strings(op, value)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a in run for b in more}
        else:
            close()
            run = {""}
    close()
    return clauses


def _postings(text: Column, trigrams: Sequence[str]) -> Column:
    low = F.lower(text)
    words = []
    for first in range(0, len(trigrams), _BITS):
        bits = [F.shiftleft(F.contains(low, F.lit(t)).cast("long"), k) for k, t in enumerate(trigrams[first : first + _BITS])]
        word = bits[0]
        for bit in bits[1:]:
            word = word.bitwiseOR(bit)
        words.append(word)
    return F.array(*words)


def _holds(postings: Column, trigrams: Sequence[str], query: list[list[frozenset[str]]]) -> Column:
    place = {t: divmod(k, _BITS) for k, t in enumerate(trigrams)}
    answer = F.lit(True)
    for clause in query:
        any_set = F.lit(False)
        for needed in clause:
            masks: dict[int, int] = {}
            for t in needed:
                word, bit = place[t]
                masks[word] = masks.get(word, 0) | 1 << bit
            all_of = F.lit(True)
            for word, mask in masks.items():
                all_of &= postings[word].bitwiseAND(F.lit(mask).cast("long")) == F.lit(mask).cast("long")
            any_set |= all_of
        answer &= any_set
    return answer


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Matches of one rule from left to right as (start, order, end, kind); positions count code points."""
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    steps = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("skip"), matches.alias("n"), judged.alias("judged"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["skip"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + m["n"]).alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(m["judged"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + m["n"]).alias("at"), kept.alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add a column ``out``: every match of every rule, ordered by start, then by the order of the rules.

    An entry is (start, order, end, kind), its end exclusive.  Null and empty
    texts have none.  An input column of that name is replaced.  Rows are
    scanned where they lie, each on its own.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for needed in clause for t in needed})
    text = F.coalesce(docs[text_col], F.lit(""))
    postings = F.col(out)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,order:int,end:int,kind:string>>")
    found = [F.when(_holds(postings, trigrams, query), _spans(text, rule, k)).otherwise(none) for k, (rule, query) in enumerate(zip(rules, queries, strict=True))]
    return docs.withColumn(out, _postings(text, trigrams)).withColumn(out, F.array_sort(F.concat(*found)))


def mask_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every found secret in the text by ``mark``; overlapping ones are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text_col), state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col(text_col), state["at"] + 1, F.length(F.col(text_col))))

    spans = max(docs.columns, key=len) + "_secrets"  # no column of the input
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(F.col(text_col))
    return find_secrets(docs, text_col=text_col, out=spans).withColumn(text_col, masked).select(docs.columns)


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    counts = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
