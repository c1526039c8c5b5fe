"""Reversible re-ranking of sibling lists ("move chosen items to the front").

Chosen items are prepended one by one in original order, so they end up in
reverse original order, followed by the other items in original order:
``a b c d`` with ``b`` and ``c`` chosen becomes ``c b a d``.  The original
position is never overwritten, so dropping the condition restores the order.

With ``C`` the number of chosen items in the list and running counts in the
original order, the new 1-based position is ``C - chosen_so_far + 1`` for a
chosen item and ``C + others_so_far`` for any other.  The running counts come
from ``sequence_scan``, split by position, so a very long list is ranked in
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators.sequence import sequence_scan

DEFAULT_SPLIT_POSITIONS = 4096


def prioritize(
    items: DataFrame,
    parent: str,
    pos: str,
    condition: Column,
    tiebreak: str,
    out: str = "new_pos",
    split_positions: int = DEFAULT_SPLIT_POSITIONS,
) -> DataFrame:
    """Add ``out`` (new 1-based position) and ``orig_rank`` per parent.

    Original order is ``(pos, tiebreak)``; a null condition counts as false.
    """
    chosen = F.coalesce(condition, F.lit(False))
    df = items.withColumn("_chosen", chosen).withColumn(
        "_psplit", F.coalesce(F.floor(F.col(pos) / split_positions).cast("long"), F.lit(0).cast("long"))
    )
    scanned = sequence_scan(
        df, [parent], [pos, tiebreak], "_psplit",
        {
            "orig_rank": ("sum", F.lit(1)),
            "_chosen_so_far": ("sum", F.col("_chosen").cast("long")),
            "_chosen_total": ("total", F.col("_chosen").cast("long")),
        },
    )
    c = F.col("_chosen_total")
    new_pos = F.when(
        F.col("_chosen"), c - F.col("_chosen_so_far") + 1
    ).otherwise(c + F.col("orig_rank") - F.col("_chosen_so_far"))
    return (
        scanned.withColumn(out, new_pos.cast("int"))
        .withColumn("orig_rank", F.col("orig_rank").cast("int"))
        .drop("_chosen", "_psplit", "_chosen_so_far", "_chosen_total")
    )
