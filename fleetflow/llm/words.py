"""Word boundaries and word hashes of whole Arrow text columns, without Python strings.

A text column arrives as one byte buffer with row offsets.  :func:`read_words`
finds the words of a slice of rows with a byte-class table and gives each word
a 64-bit hash, all in a few vector operations.  UTF-8 bytes above 0x7F always
belong to words, so byte classes are enough for every word rule used here.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(excluded: str) -> np.ndarray:
    """Table of the bytes that belong to words: all but the ASCII characters in ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words end at a space and at the control characters tab to carriage return.
SPACED = byte_class(" \t\n\v\f\r")
#: Words are runs of letters and digits; ASCII punctuation, controls and spaces end them.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """Words of rows ``row`` up to ``row + len(first) - 1`` of a column."""

    row: int
    first: np.ndarray    # per row, the index of its first word; one more entry at the end
    hashes: np.ndarray   # per word
    starts: np.ndarray   # byte offsets in ``data``
    ends: np.ndarray
    data: np.ndarray     # the bytes of the slice
    bounds: np.ndarray   # per row, the offset of its first byte; one more entry at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """Per word, its row inside the slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string column; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def row_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes; a longer row is a range of its own."""
    low, n = 0, len(bounds) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1)
        yield low, high
        low = high


def read_words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True,
               size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every row, a slice of rows at a time."""
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    all_bounds, all_data = text_buffers(column)
    for low, high in row_slices(all_bounds, size):
        bounds = all_bounds[low:high + 1] - all_bounds[low]
        data = all_data[all_bounds[low]:all_bounds[high]]
        inside = word_bytes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        yield Words(low, np.searchsorted(starts, bounds), hash_runs(data, inside, starts, ends, codes), starts, ends, data, bounds)


def hash_runs(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              codes: np.ndarray) -> np.ndarray:
    """A polynomial hash of each run of bytes, mixed."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    powers = np.full(lengths.max(), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    place = np.arange(at[-1] + lengths[-1]) - np.repeat(at, lengths)
    return mix(np.add.reduceat(codes[data[inside]] * powers[place], at)) | np.uint64(1)


def hash_windows(words: Words, size: int, whole_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and per row the index of its first one.

    With ``whole_short`` a row of fewer words, but not none, has one window: all of its words.
    """
    counts = words.counts
    n = np.maximum(counts - size + 1, 0)
    if whole_short:
        n = np.where((counts > 0) & (n == 0), 1, n)
    first = np.concatenate([[0], np.cumsum(n)])
    begin = np.arange(first[-1]) - np.repeat(first[:-1], n) + np.repeat(words.first[:-1], n)
    end = np.repeat(words.first[1:], n)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(begin), np.uint64)
    for k in range(size):
        part = padded[begin + k]
        total = (total + (np.where(begin + k < end, part, 0) if whole_short else part)) * _BASE
    return mix(total), first
