"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (instead of inferring it from the files) keeps
plans stable when a new file carries an extra or re-typed column, and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG_COMMON = [
    T.StructField("event_id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
]


def _struct(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


SCHEMAS: dict[str, T.StructType] = {
    "site_pages": _struct(
        _f("page_id", T.LongType(), False),
        _f("url", T.StringType(), False),
        _f("host", T.StringType(), False),
        _f("fetched_at", T.TimestampType(), False),
        _f("http_status", T.IntegerType(), False),
        _f("html", T.StringType()),
    ),
    "click_log": _struct(
        *_LOG_COMMON,
        _f("page_url", T.StringType(), False),
        _f("href", T.StringType()),
        _f("target", T.StringType()),
        _f("link_text", T.StringType()),
    ),
    "viewport_log": _struct(
        *_LOG_COMMON,
        _f("width", T.IntegerType()),
        _f("height", T.IntegerType()),
        _f("pixel_ratio", T.DoubleType()),
        _f("trigger", T.StringType()),
    ),
    "touch_log": _struct(
        *_LOG_COMMON,
        _f("kind", T.StringType()),
        _f("x", T.IntegerType()),
        _f("y", T.IntegerType()),
        _f("fingers", T.IntegerType()),
    ),
    "panel_log": _struct(
        *_LOG_COMMON,
        _f("kind", T.StringType()),
        _f("panel", T.StringType()),
    ),
    "form_submissions": _struct(
        _f("submission_id", T.LongType(), False),
        _f("form_id", T.IntegerType(), False),
        _f("user_id", T.LongType()),
        _f("submitted_at", T.TimestampType(), False),
        _f("user_agent", T.StringType()),
    ),
    "form_values": _struct(
        _f("submission_id", T.LongType(), False),
        _f("field_id", T.IntegerType(), False),
        _f("value", T.StringType()),
    ),
    "field_specs": _struct(
        _f("field_id", T.IntegerType(), False),
        _f("form_id", T.IntegerType(), False),
        _f("name", T.StringType(), False),
        _f("type", T.StringType(), False),
        _f("placeholder", T.StringType()),
        _f("default_value", T.StringType()),
        _f("seq", T.IntegerType(), False),
    ),
    "width_bands": _struct(
        _f("band", T.StringType(), False),
        _f("lo", T.IntegerType()),
        _f("hi", T.IntegerType()),
    ),
    "menu_entries": _struct(
        _f("entry_id", T.LongType(), False),
        _f("menu_id", T.LongType(), False),
        _f("pos", T.IntegerType(), False),
        _f("pinned", T.BooleanType()),
        _f("label", T.StringType(), False),
        _f("updated_at", T.TimestampType(), False),
    ),
    "style_assets": _struct(
        _f("asset_id", T.LongType(), False),
        _f("path", T.StringType(), False),
        _f("media_type", T.StringType(), False),
        _f("body", T.StringType()),
    ),
    "rewrite_rules": _struct(
        _f("rule_id", T.IntegerType(), False),
        _f("rule_set", T.StringType(), False),
        _f("seq", T.IntegerType(), False),
        _f("search", T.StringType(), False),
        _f("replacement", T.StringType()),
    ),
}

# The four interaction logs share (event_id, user_id, ts, received_at).
LOGS = ("click_log", "viewport_log", "touch_log", "panel_log")


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one Parquet dataset each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Nullability in ``SCHEMAS`` documents what the data promises; Spark reads
    files as nullable regardless, so no row is rejected at read time.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
