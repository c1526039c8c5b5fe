"""Running computations over a key's events without one task per key.

Sequential rules (the previous event's state, the last anchor, a running
count) are usually written as a window partitioned by the key.  When one key
holds a large share of all rows, that window puts the whole key into one task.
``sequence_scan`` splits each key into ordered slices (for events, fixed spans
of time), evaluates the window inside every (key, slice), and fixes up each
slice with a carry computed from the slices before it:

1. window over (key, slice) in event order: local running values;
2. one summary row per (key, slice), aggregated from the same partitions;
3. window over the summary rows of a key, ordered by slice: the carry;
4. join the carry back on (key, slice) and combine.

Steps 2-4 touch one row per (key, slice), so the work of a hot key is spread
over all of its slices.  Every supported computation is associative, which is
what makes the carry exact:

=============  ==================================================
kind           result per row
=============  ==================================================
``sum``        running sum, current row included (null as 0)
``total``      sum over all rows of the key
``last``       last non-null value, current row included
``last_before`` last non-null value of earlier rows
``prev``       value of the previous row (null on the first row)
``next``       value of the next row (null on the last row)
=============  ==================================================

The slice column must grow with the order (e.g. ``time_split(ts)`` for an
order starting with ``ts``) and keys must be non-null.  The order must be
total, e.g. ``(ts, event_id)`` after replays are removed.

The input is read by two branches (the local windows and the summary), which
share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "total", "last", "last_before", "prev", "next")


def sequence_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    split: str,
    specs: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Add one column per spec ``name -> (kind, expression)``; see module doc."""
    for name, (kind, _expr) in specs.items():
        if kind not in KINDS:
            raise ValueError(f"unknown scan kind {kind!r} for {name!r}")
    # The summary branch keeps every input column alive (a hash of all of them,
    # used below in a way the optimizer cannot drop), so both branches read
    # identical shuffle output and Spark runs that exchange once.
    keep_all = F.max(F.xxhash64(*[F.col(c) for c in df.columns])).alias("_sq_all")
    keys, order = list(keys), list(order)
    part = keys + [split]
    w = Window.partitionBy(*part).orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    order_struct = F.struct(*[F.col(c) for c in order])

    local_cols: list[Column] = []
    summary_aggs: list[Column] = []
    for i, (name, (kind, expr)) in enumerate(specs.items()):
        v = f"_sq{i}_v"
        loc = f"_sq{i}_loc"
        agg = f"_sq{i}_agg"
        local_cols.append(expr.alias(v))
        if kind in ("sum", "total"):
            if kind == "sum":
                local_cols.append(F.sum(expr).over(w_run).alias(loc))
            summary_aggs.append(F.sum(F.col(v)).alias(agg))
        elif kind == "last":
            local_cols.append(F.last(expr, ignorenulls=True).over(w_run).alias(loc))
            summary_aggs.append(F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order_struct)).alias(agg))
        elif kind == "last_before":
            local_cols.append(F.last(expr, ignorenulls=True).over(w_before).alias(loc))
            summary_aggs.append(F.max_by(F.col(v), F.when(F.col(v).isNotNull(), order_struct)).alias(agg))
        elif kind == "prev":
            local_cols.append(F.lag(expr).over(w).alias(loc))
            summary_aggs.append(F.max_by(F.col(v), order_struct).alias(agg))
        elif kind == "next":
            local_cols.append(F.lead(expr).over(w).alias(loc))
            summary_aggs.append(F.min_by(F.col(v), order_struct).alias(agg))
    local_cols.append(F.lag(F.lit(1)).over(w).isNull().alias("_sq_first"))
    local_cols.append(F.lead(F.lit(1)).over(w).isNull().alias("_sq_last"))
    local = df.select("*", *local_cols)

    ws = Window.partitionBy(*keys).orderBy(split)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    ws_all = Window.partitionBy(*keys)
    carry_cols: list[Column] = []
    alive = F.col("_sq_all").isNotNull()
    for i, (_name, (kind, _expr)) in enumerate(specs.items()):
        agg = F.col(f"_sq{i}_agg")
        if kind == "sum":
            carry = F.coalesce(F.sum(agg).over(ws_before), F.lit(0))
        elif kind == "total":
            carry = F.coalesce(F.sum(agg).over(ws_all), F.lit(0))
        elif kind in ("last", "last_before"):
            carry = F.last(agg, ignorenulls=True).over(ws_before)
        elif kind == "prev":
            carry = F.lag(agg).over(ws)
        else:
            carry = F.lead(agg).over(ws)
        carry_cols.append(F.when(alive, carry).alias(f"_sq{i}_carry"))
    summary = local.groupBy(*part).agg(*summary_aggs, keep_all).select(*part, *carry_cols)

    joined = local.join(summary, on=part, how="inner")
    outs: list[Column] = []
    for i, (name, (kind, _expr)) in enumerate(specs.items()):
        loc = F.col(f"_sq{i}_loc")
        carry = F.col(f"_sq{i}_carry")
        if kind == "sum":
            out = carry + F.coalesce(loc, F.lit(0))
        elif kind == "total":
            out = carry
        elif kind in ("last", "last_before"):
            out = F.coalesce(loc, carry)
        elif kind == "prev":
            out = F.when(F.col("_sq_first"), carry).otherwise(loc)
        else:
            out = F.when(F.col("_sq_last"), carry).otherwise(loc)
        outs.append(out.alias(name))
    temp = [c for c in joined.columns if c.startswith("_sq")]
    return joined.select(*[c for c in joined.columns if c not in temp], *outs)


def prepare_events(
    df: DataFrame,
    keys: Sequence[str],
    split_col: Column,
    split: str = "_split",
    event_key: str = "event_id",
) -> DataFrame:
    """Add the slice column, drop replayed copies and co-locate (key, slice).

    Copies are removed first: the aggregation keeps one row per event in every
    map task before its shuffle, so an event replayed a great many times never
    sends all its copies to one task.  The row kept is the smallest of an
    event's rows (they are identical copies); a deterministic choice lets
    Spark run the shared input once for both branches of ``sequence_scan``.
    The surviving rows are then hash partitioned on (key, slice) once, and
    every window of ``sequence_scan`` runs on that partitioning.
    """
    part = list(keys) + [split]
    with_split = df.withColumn(split, split_col)
    group = part + [event_key]
    rest = [c for c in with_split.columns if c not in group]
    if rest:
        deduped = with_split.groupBy(*group).agg(F.min(F.struct(*rest)).alias("_row")).select(
            *group, *[F.col(f"_row.{c}").alias(c) for c in rest]
        )
    else:
        deduped = with_split.distinct()
    return deduped.select(*with_split.columns).repartition(*part)
