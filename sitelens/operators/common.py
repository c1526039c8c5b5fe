"""Removal of replayed events."""

from __future__ import annotations

from pyspark.sql import DataFrame

def distinct_events(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event: replayed deliveries are exact copies of a row."""
    return df.dropDuplicates([key])
