"""Stream sorted groups through a task without holding more than a few at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never cut a group of equal ``column`` values, and the offsets of their groups.

    The rows must come sorted by that column.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[column].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1][column][-1].as_py() != keys[0]):
            yield _with_offsets([*held, batch.slice(0, last)], column)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _with_offsets(held, column)


def _with_offsets(parts: list[pa.RecordBatch], column: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches([p for p in parts if len(p)]).combine_chunks()
    keys = table[column].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
