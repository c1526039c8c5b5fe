"""Erase visitors from every table that records them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.sources import read_table
from sitelens.sources.tables import LOGS
from sitelens.storage import write_snapshot


def without_keys(table: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among the erased ones; a missing key is nobody's.

    Rows without a key take no part in the join, where they would all meet in one task.
    """
    return table.where(F.col(key).isNotNull()).join(erased, key, "left_anti").select(table.columns).unionByName(table.where(F.col(key).isNull()))


def erase_visitors(spark: SparkSession, source_dir: str, visitors: DataFrame, out_dir: str) -> DataFrame:
    """Write all logs and forms without the given visitors, and report what was removed.

    ``visitors`` has a column ``user_id``.  Log rows and submissions go by their
    visitor, form values by their submission.  All other rows stay as they are,
    replayed copies, anonymous rows and values of unknown submissions included.
    Each table becomes a new version under ``out_dir``; running the job on its
    own result changes nothing.

    Columns: table_name, rows_before, rows_erased, rows_left.
    """
    erased = visitors.select("user_id").where("user_id IS NOT NULL").distinct()
    submissions = read_table(spark, source_dir, "form_submissions")
    sent = submissions.join(erased, "user_id", "left_semi").select("submission_id").distinct()
    keys = {name: ("user_id", erased) for name in (*LOGS, "form_submissions")} | {"form_values": ("submission_id", sent)}
    counts = []
    for name, (key, gone) in keys.items():
        table = read_table(spark, source_dir, name)
        left = spark.read.parquet(write_snapshot(without_keys(table, gone, key), f"{out_dir}/{name}"))
        for rows, before in ((table, True), (left, False)):
            counts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(before).alias("before"), "n"))
    before, left = (F.sum(F.when(F.col("before") == side, F.col("n"))) for side in (True, False))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(before.alias("rows_before"), (before - left).alias("rows_erased"), left.alias("rows_left"))


ERASED_LAST_DIGIT_ONE_SQL = """
WITH s AS (SELECT submission_id FROM form_submissions WHERE user_id % 10 = 1),
r AS (SELECT 'click_log' AS table_name, coalesce(user_id % 10 = 1, false) AS gone FROM click_log
      UNION ALL SELECT 'viewport_log', coalesce(user_id % 10 = 1, false) FROM viewport_log
      UNION ALL SELECT 'touch_log', coalesce(user_id % 10 = 1, false) FROM touch_log
      UNION ALL SELECT 'panel_log', coalesce(user_id % 10 = 1, false) FROM panel_log
      UNION ALL SELECT 'form_submissions', coalesce(user_id % 10 = 1, false) FROM form_submissions
      UNION ALL SELECT 'form_values', submission_id IN (SELECT submission_id FROM s) FROM form_values)
SELECT table_name, count(*)::BIGINT AS rows_before, count(*) FILTER (gone)::BIGINT AS rows_erased, count(*) FILTER (NOT gone)::BIGINT AS rows_left
FROM r GROUP BY 1
"""
