"""Width-band operators: tag, filter and detect band changes.

Band tables are small dimensions; ``load_bands`` checks their size and
overlap once, after which tagging and filtering are plain projections and
filters on literal bounds (no join, and filters reach the Parquet scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.bands import Band, band_of, condition, find_band, load_bands
from sitelens.functions.time import time_split
from sitelens.operators.asof import latest_before
from sitelens.operators.sequence import prepare_events, sequence_scan

DEFAULT_SPLIT_SECONDS = 600


def _bands(bands: DataFrame | Sequence[Band]) -> list[Band]:
    return load_bands(bands) if isinstance(bands, DataFrame) else list(bands)


def band_assign(df: DataFrame, col: str, bands: DataFrame | Sequence[Band], out: str = "band") -> DataFrame:
    """Add ``out``: the name of the band whose closed interval holds ``col``.

    Null or unmatched values keep their row with a null band.
    """
    return df.withColumn(out, band_of(F.col(col), _bands(bands)))


def band_in_force(df: DataFrame, col: str, site: str, ts: str, history: DataFrame, out: str = "band") -> DataFrame:
    """Add ``out``: the band that held ``col`` on the row's site at the row's time.

    ``history(site, valid_from, band, lo, hi)`` holds every version of every
    site's bands; a version replaces the one before it as a whole.  ``lo`` and
    ``hi`` are inclusive and null where unbounded; where bands of a version
    overlap, the one that starts lowest counts.  Rows without a site, a time, a
    width, or a version in force keep a null band.

    The version is found by an as-of join that deals a site's rows into slices
    of time, so a site with most of all rows is spread over many tasks.
    """
    bands = F.sort_array(F.collect_list(F.struct("lo", "hi", "band"))).alias("_bands")
    versions = history.groupBy(F.col("site").alias(site), F.col("valid_from").alias("_valid_from")).agg(bands)
    value = F.col(col)

    def holds(band: Column) -> Column:
        return (band["lo"].isNull() | (value >= band["lo"])) & (band["hi"].isNull() | (value <= band["hi"])) & value.isNotNull()

    found = latest_before(df, versions, site, ts, "_valid_from", "_valid_from", ["_bands"])
    return found.withColumn(out, F.get(F.filter("_bands", holds), F.lit(0))["band"]).drop("_bands")


def band_filter(df: DataFrame, col: str, bands: DataFrame | Sequence[Band], op: str, band: str) -> DataFrame:
    """Rows whose ``col`` satisfies ``op`` against the named band."""
    b = find_band(_bands(bands), band)
    return df.filter(condition(F.col(col), b, op))


def band_transitions(
    df: DataFrame,
    key: str,
    col: str,
    bands: DataFrame | Sequence[Band],
    op: str,
    band: str,
    ts: str = "ts",
    event_id: str = "event_id",
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
) -> DataFrame:
    """Rows where a key enters or leaves a band condition, with ``edge``.

    Rows with a null key or value are dropped, replayed copies count once,
    each key starts outside the condition, and events are ordered by
    ``(ts, event_id)``.  ``edge`` is ``enter`` when the condition becomes true
    and ``leave`` when it becomes false.
    """
    b = find_band(_bands(bands), band)
    kept = df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
    prepared = prepare_events(kept, [key], time_split(F.col(ts), split_seconds), event_key=event_id)
    cond = condition(F.col(col), b, op)
    return crossings(prepared.withColumn("_in", cond), key, [ts, event_id], "_split").drop("_in", "_split")


def crossings(df: DataFrame, key: str, order: Sequence[str], split: str, inside: str = "_in") -> DataFrame:
    """Rows whose ``inside`` differs from that of the key's row before, with ``edge``; a key starts outside."""
    scanned = sequence_scan(df, [key], order, split, {"_was_in": ("prev", F.col(inside))})
    was_in = F.coalesce(F.col("_was_in"), F.lit(False))
    edge = F.when(F.col(inside), F.lit("enter")).otherwise(F.lit("leave"))
    return scanned.filter(F.col(inside) != was_in).withColumn("edge", edge).drop("_was_in")
