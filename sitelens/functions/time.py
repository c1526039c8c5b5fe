"""UTC calendar helpers that do not depend on the session time zone.

``to_date(ts)`` follows ``spark.sql.session.timeZone``; reports here are
defined on UTC days and hours, so they are derived from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS_PER_SECOND)


def delay_over(start: Column, end: Column, seconds: int) -> Column:
    """True when ``end`` is more than ``seconds`` after ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) > seconds * MICROS_PER_SECOND


def time_split(ts: Column, seconds: int) -> Column:
    """Index of the fixed ``seconds``-wide slice of time that holds ``ts``.

    Sequential operators partition a key's events by (key, slice) so that one
    very active key is spread over many tasks; the slice index grows with
    ``ts`` and therefore with the (ts, event_id) event order.
    """
    # Never null (a null ts gets slice 0), so Spark infers no extra filter on it.
    return F.coalesce(F.floor(F.unix_micros(ts) / (seconds * MICROS_PER_SECOND)).cast("long"), F.lit(0).cast("long"))
