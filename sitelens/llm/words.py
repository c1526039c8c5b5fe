"""Vectorised word and n-gram hashing over Arrow text columns.

Words are found and hashed on the UTF-8 bytes of a whole batch at once, so the
cost per word is a few array operations rather than a Python object.  Hashes
are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
#: Bytes that belong to a word: everything but white space, or letters, digits and non-ASCII only.
NOT_SPACE = ~np.isin(_BYTES, [32, *range(9, 14)])
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)

_BLOCK = 1 << 18
_ODD = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def small_batches(batches: Iterable[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset of each text in them; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the words; a word never runs from one text into the next."""
    inside = letters[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of each byte range, with A-Z folded to a-z if asked."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values = values[_LOWER] if fold else values
    hashes = np.empty(len(starts), np.uint64)
    block_powers, inverse = _powers(_ODD, _BLOCK + 1), _powers(pow(_ODD, -1, 1 << 64), _BLOCK + 1)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, origin + _BLOCK, "right")))
        n = int(stops[last - 1] - origin)
        powers = block_powers if n <= _BLOCK else _powers(_ODD, n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[origin : origin + n]] * powers[:n], out=sums[1:])
        hashes[first:last] = (sums[stops[first:last] - origin] - sums[starts[first:last] - origin]) * inverse[starts[first:last] - origin]
        first = last
    return mix(hashes)


def word_hashes(texts: pa.Array, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z folded to a-z, and the offset of each text's first word."""
    data, offsets = text_bytes(texts)
    starts, stops = word_spans(data, offsets, letters)
    return span_hashes(data, starts, stops), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, n: int, gap: int = 0) -> np.ndarray:
    """Hash of the ``n`` words from each position, with ``gap`` words left out after the first."""
    span = n + gap
    if len(words) < span:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - span + 1, (n * 1_000_003 + gap * 7919) & _WORD, np.uint64)
    for k in range(n):
        at = k + gap if k else 0
        total = total * np.uint64(_ODD) + words[at : len(words) - span + 1 + at]
    return mix(total)


def gram_starts(offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which ``span`` words lie within one text, and the number of that text."""
    counts = np.maximum(np.diff(offsets) - span + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[:-1][text] + within, text
