"""Arrow columns of texts as flat numpy arrays.

The text operators work on many texts at once: the UTF-8 bytes of a slice of a
column stand in one array, ``bounds`` says where each text begins and ends, and
words, lines and n-grams are found and hashed with array operations. Words are
runs of bytes other than the ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
"""Texts are worked on in slices of about this many bytes, which bounds memory."""

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(data, bounds)`` for consecutive runs of whole texts; a null is an empty text.

    Text ``i`` of a slice is ``data[bounds[i]:bounds[i + 1]]``. A text longer
    than ``limit`` has a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word.

    The last array has one more entry, the number of words.
    """
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit rolling hash of each span of bytes, equal wherever the bytes are equal."""
    sums = _prefix_sums(data)
    return mixed((sums[ends] - sums[starts]) * _inverse_powers[starts])


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the first bytes' codes, each times the power of its place."""
    global _powers, _inverse_powers
    if len(_powers) <= len(data):
        size = max(2 * SLICE_BYTES, len(data) + 1)
        _powers = np.full(size, _BASE, np.uint64)
        _inverse_powers = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        _powers[0] = _inverse_powers[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverse_powers, out=_inverse_powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[:len(data)], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any part of them may serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` bytes that begin at each place, as far as there are so many."""
    if len(data) < n:
        return np.zeros(0, np.uint64)
    sums = _prefix_sums(data)
    sums = sums[n:] - sums[:-n]
    sums *= _inverse_powers[:len(sums)]
    return mixed(sums)
