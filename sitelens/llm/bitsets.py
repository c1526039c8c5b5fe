"""Fixed-size summaries of hash columns, to drop rows early that a later join would drop anyway."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB, whatever the number of hashes; a set that fills up only saves fewer rows.
BITS = 26


def bit_set(hashes: DataFrame, column: str) -> np.ndarray:
    """The leading bits of all hashes in a long column; at most 2**20 rows come to the driver."""
    lead = F.shiftrightunsigned(F.col(column), 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - BITS}) & 63 as int))")
    found = np.zeros(1 << BITS - 6, np.uint64)
    rows = hashes.groupBy(F.shiftrightunsigned(lead, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that are not in the set."""
    lead = hashes >> np.uint64(64 - BITS)
    return (bits[(lead >> np.uint64(6)).astype(np.int64)] >> (lead & np.uint64(63)) & np.uint64(1)).astype(bool)
