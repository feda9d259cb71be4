"""Words of whole text columns as NumPy arrays, read straight from Arrow buffers.

The texts of a batch lie end to end in one byte array, so splitting, hashing and counting are array
operations and no Python string is made per word. A key is a 64-bit hash of the word's bytes: equal
words have equal keys everywhere, and two different words share one with a chance of about 2^-64.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STRIDE = 1 << 18
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a batch in order; those of text i are first[i] up to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    held = _powers.get(int(base), np.empty(0))
    if len(held) < n:
        held = np.full(max(n, _STRIDE + 4096), base, np.uint64)
        held[0] = 1
        held = np.cumprod(held)
        if n <= 2 * _STRIDE:
            _powers[int(base)] = held
    return held[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end as bytes, and where each begins (one more entry ends the last). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    if len(column) == 0 or held is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(held, np.uint8)[at[0]:at[-1]], at - at[0]


def parts(column: pa.Array, max_bytes: int = 1 << 19, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_rows`` rows and ``max_bytes`` of text, or one longer text alone.

    Parts this small keep the arrays in the processor's cache, which doubles the speed.
    """
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(total, total[low] + max_bytes, "right")) - 1)
        high = min(high, low + max_rows)
        yield low, high
        low = high


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of byte spans, given in order of start and of end; a stride at a time bounds the memory."""
    keys = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(start, start[low] + _STRIDE)))
        a, b = int(start[low]), int(end[high - 1])
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[a:b]] * _power(_BASE, b - a), out=total[1:])
        keys[low:high] = (total[end[low:high] - a] - total[start[low:high] - a]) * _power(_BASE_INVERSE, b - a + 1)[start[low:high] - a]
        low = high
    return mix(keys + (end - start).astype(np.uint64))


def spans(data: np.ndarray, at: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest runs without a byte of ``gap`` (a mask over the 256 bytes); none crosses two texts."""
    inside = ~gap[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def split_words(data: np.ndarray, at: np.ndarray, gap: np.ndarray = BLANK, lower: bool = False) -> Words:
    """Words between ``gap`` bytes; ``lower`` reads A-Z as a-z."""
    start, end = spans(data, at, gap)
    return Words(start, end, span_keys(_LOWER[data] if lower else data, start, end), np.searchsorted(start, at))


def window_keys(keys: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` consecutive words within a text, and each run's first word."""
    n = np.diff(first)
    at = np.arange(len(keys))
    at = at[at + size <= np.repeat(first[1:], n)]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mix(out + keys[at + k])
    return out, at


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, whose entries are first[i] up to first[i + 1]."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def byte_sums(chosen: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of chosen bytes in each text."""
    out = np.zeros(len(at) - 1, np.int64)
    full = np.diff(at) > 0
    if full.any():
        out[full] = np.add.reduceat(chosen.view(np.uint8), at[:-1][full], dtype=np.int64)
    return out


class Tally:
    """Counts per key in bounded memory: a caller passes them on whenever many different keys are held."""

    def __init__(self, limit: int = 500_000):
        self.keys, self.counts, self.new, self.limit = [], [], 0, limit

    def add(self, keys: np.ndarray) -> bool:
        """Count ``keys``; true when it is time to ``drain``."""
        found, n = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(n)
        self.new += len(found)
        return self.new > self.limit and len(self._merge()[0]) > self.limit

    def _merge(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.keys:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate(self.counts), len(keys)).astype(np.int64)
        self.keys, self.counts, self.new = [keys], [counts], 0
        return keys, counts

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts since the last time; a key may come again later."""
        held = self._merge()
        self.keys, self.counts = [], []
        return held
