"""Exact medians and frequent values without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.sequence import sequence_scan


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, tiebreak: str, split_width: float, out: str = "median"
) -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values).

    Ranks come from ``sequence_scan`` over slices ``floor(value / split_width)``,
    so a large group is ranked in many tasks; only the one or two middle rows
    per key are aggregated.  Null values are ignored.  ``tiebreak`` must make
    ``(value, tiebreak)`` unique.
    """
    keys = list(keys)
    vals = df.filter(F.col(value).isNotNull()).select(
        *keys, value, tiebreak, F.coalesce(F.floor(F.col(value) / split_width).cast("long"), F.lit(0).cast("long")).alias("_msplit")
    )
    ranked = sequence_scan(
        vals, keys, [value, tiebreak], "_msplit",
        {"_rank": ("sum", F.lit(1)), "_n": ("total", F.lit(1))},
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*keys).agg(F.avg(value).alias(out))


def frequent_values(df: DataFrame, keys: Sequence[str], value: str, share: float, least: int = 1, buckets: int = 4096) -> DataFrame:
    """Every value that at least ``share`` of its group's rows have, and at least ``least`` rows.

    Columns: the keys, ``value``, ``rows`` and ``share``.  Null values count as a
    value of their own.  Values are first counted by hash bucket.  A frequent
    value makes its bucket frequent, so the many rare values of other buckets are
    dropped before values themselves are grouped; none that qualifies is missed.
    """
    keys = list(keys)
    groups = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    bucketed = df.select(*keys, value, F.pmod(F.xxhash64(value), F.lit(buckets)).alias("_bucket"))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_held"))
    totals = counts.groupBy(*groups).agg(F.sum("_held").alias("_total"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)], F.lit(True))

    enough = F.col("_held") >= F.greatest(F.lit(least), F.lit(share) * F.col("_total") * (1 - 1e-12))
    full = counts.join(totals, same).where(enough).select(*groups, F.col("_bucket").alias("_full"), "_total")
    kept = bucketed.join(full, same & (F.col("_bucket") == F.col("_full")))
    found = kept.groupBy(*keys, value, "_total").agg(F.count(F.lit(1)).alias("_held")).where(enough)
    return found.select(*keys, value, F.col("_held").alias("rows"), (F.col("_held") / F.col("_total")).alias("share"))
