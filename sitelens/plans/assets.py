"""Style-asset rewriting, encoding and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.rewrite import load_rules, rule_hits, text_rewrite, text_rewrite_many
from sitelens.sources import read_table
from sitelens.storage import job_dir, write_checked

SVG = "image/svg+xml"
DATA_URL_PREFIX = 'url("data:image/svg+xml;charset=utf8,'
DATA_URL_SUFFIX = '")'


def _assets(spark, source_dir):
    return read_table(spark, source_dir, "style_assets")


def _rules(spark, source_dir, rule_set):
    return load_rules(read_table(spark, source_dir, "rewrite_rules"), rule_set)


def text_rewrite_assets(spark: SparkSession, source_dir: str, rule_set: str = "asset_paths") -> DataFrame:
    """Every asset body rewritten with one rule set, and whether it changed."""
    rules = [(s, r) for _id, _seq, s, r in _rules(spark, source_dir, rule_set)]
    out = text_rewrite(_assets(spark, source_dir).select("asset_id", "body"), "body", rules)
    return out.select("asset_id", "body", "changed")


def rewritten_assets(spark: SparkSession, source_dir: str, rules: list[tuple[str, str | None]]) -> DataFrame:
    """Every asset body rewritten with a long list of ordered rules, such as moved paths or colours."""
    return text_rewrite_many(_assets(spark, source_dir).select("asset_id", "body"), "body", rules).select("asset_id", "body", "changed")


def text_rewrite_rule_hits(spark: SparkSession, source_dir: str, rule_set: str = "svg_url") -> DataFrame:
    """Replacements each rule of the SVG preset makes across all SVG assets."""
    rules = _rules(spark, source_dir, rule_set)
    svg = _assets(spark, source_dir).filter((F.col("media_type") == SVG) & F.col("body").isNotNull())
    hits = rule_hits(svg.select("body"), "body", rules)
    return hits.select("rule_id", "seq", "search", "hits", F.col("rows").alias("assets"))


def encoded_svg_assets(spark: SparkSession, source_dir: str, rule_set: str = "svg_url") -> DataFrame:
    """SVG assets as CSS data-URL values; without a body the value is null and ``reason`` is set."""
    rules = [(s, r) for _id, _seq, s, r in _rules(spark, source_dir, rule_set)]
    svg = _assets(spark, source_dir).filter(F.col("media_type") == SVG).select("asset_id", "path", "body")
    value = F.concat(F.lit(DATA_URL_PREFIX), F.col("body"), F.lit(DATA_URL_SUFFIX)).alias("css_value")
    reason = F.when(F.col("body").isNull(), F.lit("null_body")).alias("reason")
    return text_rewrite(svg, "body", rules, changed=None).select("asset_id", "path", value, reason)


def style_asset_encode_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every SVG asset as a CSS data-URL value; null bodies to quarantine."""
    out = out_dir or job_dir(spark, "svg_data_urls", source_dir)
    path = write_checked(encoded_svg_assets(spark, source_dir), out, "encoded", [])
    return spark.read.parquet(path).select("asset_id", "path", "css_value")


def asset_duplicate_bodies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of assets with identical bodies (two or more assets each).

    Grouping is on (SHA-256 of the body, length) so bodies themselves are
    never shuffled.
    """
    assets = _assets(spark, source_dir).filter(F.col("body").isNotNull() & (F.col("body") != ""))
    keyed = assets.select("asset_id", "media_type", F.sha2("body", 256).alias("_h"), F.length("body").alias("body_chars"))
    return keyed.groupBy("_h", "body_chars").agg(
        F.min("asset_id").alias("first_asset_id"),
        F.sort_array(F.collect_list("asset_id")).alias("asset_ids"),
        F.count(F.lit(1)).cast("int").alias("n_assets"),
        F.min_by("media_type", "asset_id").alias("media_type"),
    ).filter(F.col("n_assets") >= 2).select(
        "first_asset_id", "asset_ids", "n_assets", "media_type", F.col("body_chars").cast("int")
    )


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

_RULES = """
rules AS (SELECT row_number() OVER (ORDER BY seq, rule_id) AS step, rule_id, seq, search,
                 coalesce(replacement, '') AS replacement
          FROM rewrite_rules WHERE rule_set = '{rule_set}')
"""

TEXT_REWRITE_ASSET_PATHS_SQL = (
    "WITH RECURSIVE " + _RULES.format(rule_set="asset_paths") + """,
r(asset_id, original, body, step) AS (
  SELECT asset_id, body, body, 0 FROM style_assets
  UNION ALL
  SELECT r.asset_id, r.original, replace(r.body, rules.search, rules.replacement), r.step + 1
  FROM r JOIN rules ON rules.step = r.step + 1)
SELECT asset_id, body, coalesce(body <> original, false) AS changed FROM r
WHERE step = (SELECT count(*) FROM rules)
"""
)

TEXT_REWRITE_SVG_RULE_HITS_SQL = (
    "WITH RECURSIVE " + _RULES.format(rule_set="svg_url") + """,
r(asset_id, body, step) AS (
  SELECT asset_id, body, 0 FROM style_assets WHERE media_type = 'image/svg+xml' AND body IS NOT NULL
  UNION ALL
  SELECT r.asset_id, replace(r.body, rules.search, rules.replacement), r.step + 1
  FROM r JOIN rules ON rules.step = r.step + 1),
h AS (SELECT rules.rule_id, rules.seq, rules.search, r.asset_id,
             (length(r.body) - length(replace(r.body, rules.search, ''))) // length(rules.search) AS hits
      FROM r JOIN rules ON rules.step = r.step + 1)
SELECT rule_id::INT AS rule_id, seq::INT AS seq, search, sum(hits)::BIGINT AS hits,
       count(*) FILTER (WHERE hits > 0)::BIGINT AS assets
FROM h GROUP BY 1, 2, 3
"""
)

STYLE_ASSET_ENCODE_SQL = (
    "WITH RECURSIVE " + _RULES.format(rule_set="svg_url") + """,
r(asset_id, path, body, step) AS (
  SELECT asset_id, path, body, 0 FROM style_assets WHERE media_type = 'image/svg+xml' AND body IS NOT NULL
  UNION ALL
  SELECT r.asset_id, r.path, replace(r.body, rules.search, rules.replacement), r.step + 1
  FROM r JOIN rules ON rules.step = r.step + 1)
SELECT asset_id, path, 'url("data:image/svg+xml;charset=utf8,' || body || '")' AS css_value FROM r
WHERE step = (SELECT count(*) FROM rules)
"""
)

ASSET_DUPLICATE_BODIES_SQL = """
SELECT min(asset_id) AS first_asset_id, list(asset_id ORDER BY asset_id) AS asset_ids, count(*)::INT AS n_assets,
       arg_min(media_type, asset_id) AS media_type, length(body)::INT AS body_chars
FROM style_assets WHERE body IS NOT NULL AND body <> ''
GROUP BY body HAVING count(*) >= 2
"""
