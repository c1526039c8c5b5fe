"""Open/closed state of slide-out panels from their event log.

Event kinds, matched exactly: ``toggle`` flips the state; ``outside_click``
and ``close_link`` hide; ``nav_link``, ``swipe`` and ``escape`` hide only
when listed in ``hide_on``; anything else (``inside_click``, null, unknown
kinds) changes nothing.  Hiding a hidden panel does nothing, and each key
starts hidden.

Set-based form: with ``T`` the running count of toggles and ``H`` the value
of ``T`` at the latest hiding event, the panel is open after an event exactly
when ``T - H`` is odd.  Events are split into slices of time, so a very active
visitor is spread over many tasks: the counts run inside each slice, and a
slice hands on one row saying whether it hid the panel and how often it was
toggled since.  Only a slice's events before its first hide depend on the
state it began with.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.time import seconds_between, time_split
from sitelens.operators.sequence import prepare_events, sequence_scan

ALWAYS_HIDE = ("outside_click", "close_link")
OPTIONAL_HIDE = ("nav_link", "swipe", "escape")
DEFAULT_HIDE_ON = ("nav_link", "swipe")
DEFAULT_SPLIT_SECONDS = 3600


def _scan_state(events: DataFrame, keys: Sequence[str], hide_on: Iterable[str], split_seconds: int) -> DataFrame:
    hide_kinds = list(ALWAYS_HIDE) + [k for k in OPTIONAL_HIDE if k in set(hide_on)]
    kept = events
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    prepared = prepare_events(kept, keys, time_split(F.col("ts"), split_seconds))
    toggles = F.coalesce(F.col("kind") == "toggle", F.lit(False))
    hides = F.coalesce(F.col("kind").isin(*hide_kinds), F.lit(False))
    in_slice = Window.partitionBy(*keys, "_split").orderBy("ts", "event_id")
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    hidden_at = F.when(hides, F.col("_t"))
    local = prepared.withColumn("_t", F.count_if(toggles).over(so_far)).withColumns(
        {"_h": F.max(hidden_at).over(so_far), "_h_before": F.max(hidden_at).over(earlier)}
    )
    begun = _slice_starts(local, keys)
    state = local.join(begun, on=[*keys, "_split"])

    def is_open(hidden_at: Column) -> Column:
        return (F.col("_t") - F.coalesce(hidden_at, F.col("_began"))) % 2 != 0

    visible = is_open(F.col("_h"))
    # State before the event: a toggle inverts it; a hide follows the earlier hides.
    was_visible = F.when(toggles, ~visible).when(hides, is_open(F.col("_h_before"))).otherwise(visible)
    return state.withColumns({"visible": visible, "_was_visible": was_visible})


def _slice_starts(local: DataFrame, keys: list[str]) -> DataFrame:
    """Per slice ``_began``: minus the toggles since the last hide before it."""
    # Hashing every column keeps both readers of the shuffled events alike, so Spark shuffles them once.
    all_columns = F.max(F.xxhash64(*local.columns)).alias("_all")
    slices = local.groupBy(*keys, "_split").agg(F.max("_t").alias("_toggles"), F.max("_h").alias("_hidden_at"), all_columns)
    by_time = Window.partitionBy(*keys).orderBy("_split")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_toggles").over(earlier), F.lit(0))
    hidden_at = F.max(F.col("_before") + F.col("_hidden_at")).over(earlier)
    began = F.when(F.col("_all").isNotNull(), F.coalesce(hidden_at, F.lit(0)) - F.col("_before"))
    return slices.withColumn("_before", before).select(*keys, "_split", began.alias("_began"))


def toggle_state(
    events: DataFrame,
    keys: Sequence[str] = ("user_id", "panel"),
    hide_on: Iterable[str] = DEFAULT_HIDE_ON,
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
) -> DataFrame:
    """Input rows (one per distinct event, null keys dropped) plus ``visible``."""
    state = _scan_state(events, list(keys), hide_on, split_seconds)
    return state.drop("_t", "_h", "_h_before", "_began", "_was_visible", "_split")


def open_episodes(
    events: DataFrame,
    keys: Sequence[str] = ("user_id", "panel"),
    hide_on: Iterable[str] = DEFAULT_HIDE_ON,
    split_seconds: int = DEFAULT_SPLIT_SECONDS,
) -> DataFrame:
    """Maximal runs of open state per key, with the event that closed each run.

    Columns: keys, open_event_id, open_ts, close_event_id, close_ts,
    close_kind, seconds (null while still open at the key's last event).
    """
    keys = list(keys)
    state = _scan_state(events, keys, hide_on, split_seconds)
    opens = F.col("visible") & ~F.col("_was_visible")
    closes = ~F.col("visible") & F.col("_was_visible")
    edges = state.filter(opens | closes).select(
        *keys, "_split", "ts", "event_id", "kind", opens.alias("_open")
    )
    closer = F.struct(F.col("event_id").alias("id"), F.col("ts").alias("ts"), F.col("kind").alias("kind"))
    paired = sequence_scan(edges, keys, ["ts", "event_id"], "_split", {"_next": ("next", closer)})
    return paired.filter("_open").select(
        *keys,
        F.col("event_id").alias("open_event_id"),
        F.col("ts").alias("open_ts"),
        F.col("_next.id").alias("close_event_id"),
        F.col("_next.ts").alias("close_ts"),
        F.col("_next.kind").alias("close_kind"),
        seconds_between(F.col("ts"), F.col("_next.ts")).alias("seconds"),
    )
