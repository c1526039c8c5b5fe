"""Hourly link-click action counts from the click stream.

A windowed aggregation in append mode: what arrived in an hour of event time is
written once, when the watermark has passed its end.  Clicks dated in the future
arrive in an earlier hour than that of their date, so the table can hold several
rows for an hour; readers add them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.time import utc_hour
from sitelens.operators.clicks import click_action
from sitelens.streaming.common import on_time_events, read_stream, run_until_caught_up, stream_checkpoint


def hourly_action_counts(clicks: DataFrame, panel_id: str = "navPanel") -> DataFrame:
    kept = on_time_events(clicks)
    labelled = kept.select("event_time", utc_hour(F.col("ts")).alias("window_start"), click_action(F.col("href"), F.col("target"), panel_id).alias("action"))
    counts = labelled.groupBy(F.window("event_time", "1 hour").alias("w"), "window_start", "action").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select("window_start", "action", "clicks")


def read_click_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per hour and action from the stream's table."""
    written = spark.read.schema("window_start timestamp, action string, clicks long").parquet(table_dir)
    return written.groupBy("window_start", "action").agg(F.sum("clicks").alias("clicks"))


def start_click_count_job(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    stream = read_stream(spark, source_path, "click_log", max_files_per_trigger)
    writer = (
        hourly_action_counts(stream)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "click_counts", source_path, table_dir))
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_click_count_job(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str | None = None, **options) -> DataFrame:
    run_until_caught_up(start_click_count_job(spark, source_path, table_dir, checkpoint, **options))
    return read_click_counts(spark, table_dir)
