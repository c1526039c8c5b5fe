"""Menu re-ranking reports and job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.ranking import prioritize
from sitelens.sources import read_table
from sitelens.storage import job_dir, write_snapshot


def prioritized_entries(spark: SparkSession, source_dir: str, with_label: bool = True) -> DataFrame:
    """Menu entries re-ranked with pinned entries first (null pinned is false).

    Only the columns used later are read, so the ranking scans them once.
    """
    cols = ["entry_id", "menu_id", "pos", "pinned"] + (["label"] if with_label else [])
    entries = read_table(spark, source_dir, "menu_entries").select(*cols)
    return prioritize(entries, "menu_id", "pos", F.col("pinned"), "entry_id")


def prioritize_menu_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entry with its new 1-based position; pos is kept unchanged."""
    return prioritized_entries(spark, source_dir, with_label=False).select("entry_id", "menu_id", "pos", "pinned", "new_pos")


def menu_top_entries(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The first three entries of every menu after re-ranking."""
    return prioritized_entries(spark, source_dir).filter(F.col("new_pos") <= top).select(
        "menu_id", "new_pos", "entry_id", "label", "pinned"
    )


def menu_moved_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Menus, entries, pinned entries and entries whose position changes."""
    ranked = prioritized_entries(spark, source_dir, with_label=False)
    return ranked.agg(
        F.countDistinct("menu_id").alias("menus"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("pinned"), 1)).alias("pinned_entries"),
        F.count(F.when(F.col("new_pos") != F.col("orig_rank"), 1)).alias("moved_entries"),
    )


def menu_label_orders(ranked: DataFrame) -> DataFrame:
    item = F.struct("new_pos", "label", "entry_id")
    return ranked.groupBy("menu_id").agg(
        F.array_sort(F.collect_list(item)).alias("_items"),
        F.count(F.when(F.col("new_pos") != F.col("orig_rank"), 1)).cast("int").alias("moved"),
    ).select(
        "menu_id",
        F.transform("_items", lambda x: x["label"]).alias("labels"),
        F.transform("_items", lambda x: x["entry_id"]).alias("entry_ids"),
        "moved",
    )


def menu_priority_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the re-ranked entries (pos kept) and each menu's new label order."""
    out = out_dir or job_dir(spark, "menu_priority", source_dir)
    ranked_path = write_snapshot(
        prioritized_entries(spark, source_dir).select("entry_id", "menu_id", "pos", "pinned", "label", "new_pos", "orig_rank"),
        f"{out}/entries",
    )
    orders_path = write_snapshot(menu_label_orders(spark.read.parquet(ranked_path)), f"{out}/menus")
    return spark.read.parquet(orders_path).select("menu_id", "labels", "entry_ids", "moved")


# Reference SQL (DuckDB dialect, raw tables as views) stating what each report returns.

PRIORITIZE_PINNED_SQL = """
WITH e AS (SELECT *, coalesce(pinned, false) AS ch FROM menu_entries)
SELECT entry_id, menu_id, pos, pinned,
       row_number() OVER (PARTITION BY menu_id ORDER BY CASE WHEN ch THEN 0 ELSE 1 END,
                          CASE WHEN ch THEN -pos END, CASE WHEN ch THEN -entry_id END, pos, entry_id)::INT AS new_pos
FROM e
"""

MENU_TOP_ENTRIES_SQL = f"""
WITH p AS ({PRIORITIZE_PINNED_SQL})
SELECT p.menu_id, p.new_pos, p.entry_id, m.label, p.pinned FROM p JOIN menu_entries m USING (entry_id)
WHERE p.new_pos <= 3
"""

MENU_MOVED_SUMMARY_SQL = f"""
WITH p AS ({PRIORITIZE_PINNED_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY menu_id ORDER BY pos, entry_id) AS orig FROM p)
SELECT count(DISTINCT menu_id)::BIGINT AS menus, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE pinned)::BIGINT AS pinned_entries,
       count(*) FILTER (WHERE new_pos <> orig)::BIGINT AS moved_entries
FROM o
"""

MENU_LABEL_ORDERS_SQL = f"""
WITH p AS ({PRIORITIZE_PINNED_SQL}),
o AS (SELECT p.*, m.label, row_number() OVER (PARTITION BY p.menu_id ORDER BY p.pos, p.entry_id) AS orig
      FROM p JOIN menu_entries m USING (entry_id))
SELECT menu_id, list(label ORDER BY new_pos) AS labels, list(entry_id ORDER BY new_pos) AS entry_ids,
       count(*) FILTER (WHERE new_pos <> orig)::INT AS moved
FROM o GROUP BY menu_id
"""
