"""Vectorised hashing of byte spans (words, shingles) in Arrow text columns.

All functions work on the UTF-8 buffer of a whole Arrow batch at once. Temporary
arrays cover one window of the buffer at a time, so memory stays proportional
to the batch itself however long its texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_U = np.uint64
#: Bytes hashed at once; a single longer span gets a window of its own.
WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

#: The separators between words: space and the five controls from tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Upper-case ASCII letters to lower case, every other byte to itself.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_LOWER_VALUES = _BYTE_VALUES[ASCII_LOWER]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), which ascend and don't overlap."""
    values = _LOWER_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + WINDOW, "right")))
        size = int(ends[j - 1] - low)
        power, inverse = _powers(max(WINDOW, 1 << (size - 1).bit_length()) if size else WINDOW)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * power[:size], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * inverse[np.minimum(a, len(inverse) - 1)]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the index of its first word (one more at the end)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    blank = BLANK[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = True
    before[1:] = blank
    before[offsets] = True
    starts = np.flatnonzero(before[:-1] & ~blank)
    after = np.empty(len(data) + 1, bool)
    after[:-1] = blank
    after[offsets] = True
    ends = np.flatnonzero(after[1:] & ~blank) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and each row's first word index."""
    data, offsets = utf8(column)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends, fold_case), first


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words, in order."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mix(total * _U(_BASE) + words[k : k + count])
    return total


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of its runs of `size` words.

    `first` holds the rows' first word indexes and the end. A text with fewer
    words has one shingle, the whole sequence; a text without words has none.
    """
    runs = run_hashes(words, size)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(runs[a : b - size + 1]) if b - a >= size else run_hashes(words[a:b], b - a) if b > a else words[:0]
