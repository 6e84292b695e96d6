"""Whole columns of text as flat numpy arrays: word spans, word hashes and
hashes of word windows.

A batch of documents is one byte array and one offset array, so finding and
hashing its words takes a fixed number of vector operations whatever the number
of documents.  Every function works on whole texts; memory stays bounded because
callers cut batches with :func:`bounded` and hashing walks long arrays in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BLOCK = 1 << 20
_MASK = (1 << 64) - 1
#: ASCII white space: tab, line feed, vertical tab, form feed, return, space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: One fixed random 64-bit value per byte.
BYTE_CODES = np.random.default_rng(20260101).integers(1, _MASK, 256, np.uint64, endpoint=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(MULTIPLIER, BLOCK + 1)
INVERSES = _powers(pow(MULTIPLIER, -1, 1 << 64), BLOCK + 1)


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding at most ``most`` bytes of text, or one row."""
    for batch in batches:
        ends = flat_text(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word index at which each row starts.

    ``outside`` marks the bytes that belong to no word.  Words never cross rows.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~outside[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # two rows touch without white space
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of codes[start:end] for each span, from prefix sums of a polynomial.

    Spans are ordered by start.  ``codes`` holds bytes or 64-bit values.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = int(np.searchsorted(starts, base + BLOCK // 2, "left"))
        stop = max(at + 1, stop)
        last = int(ends[at:stop].max())
        if last - base > BLOCK:  # a span longer than half a block
            stop, last = at + 1, int(ends[at])
            out[at] = _long_hash(codes[base:last])
        else:
            block = codes[base:last]
            block = BYTE_CODES[block] if block.dtype == np.uint8 else block
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * POWERS[: len(block)], out=sums[1:])
            s, e = starts[at:stop] - base, ends[at:stop] - base
            out[at:stop] = (sums[e] - sums[s]) * INVERSES[s]
        at = stop
    return mixed(out + (ends - starts).astype(np.uint64))


def _long_hash(codes: np.ndarray) -> np.uint64:
    total, factor = 0, 1
    for i in range(0, len(codes), BLOCK):
        part = codes[i : i + BLOCK]
        part = BYTE_CODES[part] if part.dtype == np.uint8 else part
        total = (total + factor * int((part * POWERS[: len(part)]).sum(dtype=np.uint64))) & _MASK
        factor = factor * pow(MULTIPLIER, BLOCK, 1 << 64) & _MASK
    return np.uint64(total)


def window_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n`` consecutive words of one row, and the index of its first word.

    ``rows`` holds the word index at which each row starts, and the total.
    """
    first = np.arange(max(0, len(words) - n + 1))
    ends = np.repeat(rows[1:], np.diff(rows))[: len(first)]
    first = first[first + n <= ends]
    return span_hashes(words, first, first + n), first
