"""Click classification of the slide-out panel's link handler."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("ignore", "close", "new_window", "same_window")


def click_action(href: Column, target: Column, panel_id: str = "navPanel") -> Column:
    """First matching action of a link click.

    ``ignore`` for a null, empty or ``#`` href; ``close`` for ``#<panel_id>``;
    ``new_window`` when target is exactly ``_blank``; else ``same_window``.
    No trimming or case folding.
    """
    return (
        F.when(href.isNull() | href.isin("", "#"), F.lit("ignore"))
        .when(href == F.lit("#" + panel_id), F.lit("close"))
        .when(F.coalesce(target == F.lit("_blank"), F.lit(False)), F.lit("new_window"))
        .otherwise(F.lit("same_window"))
    )


def link_actions(clicks: DataFrame, panel_id: str = "navPanel", href: str = "href", target: str = "target") -> DataFrame:
    """Add ``action`` to every click row."""
    return clicks.withColumn("action", click_action(F.col(href), F.col(target), panel_id))
