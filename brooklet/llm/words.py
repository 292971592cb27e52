"""White-space separated words of UTF-8 texts as 64-bit hashes, computed with NumPy.

A word is a run of bytes other than space and the control characters tab to carriage
return; A to Z count as a to z. Equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letters(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        upper = (codes >= 65) & (codes <= 90)
        codes = np.where(upper, codes + np.uint64(32), codes)
    return mix((codes + np.uint64(1)) * _GOLDEN)


_FOLDED = _letters(True)
EXACT = _letters(False)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Powers of an odd number and of its inverse modulo 2**64, extended as texts need them.
_FACTOR = 0xD6E8FEB86659FD93
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array, size: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts as their joined UTF-8 bytes and the offsets between them.

    A slice holds about ``size`` bytes, or one longer text. Null counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset :][: len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word; no word reaches over two texts."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][filled]
    first[edges] = inside[edges]
    edges = offsets[1:][filled] - 1
    last[edges] = inside[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashes_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[starts:ends]``, letters folded to lower case."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        # A block of whole words, so that long texts need little memory.
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        stop = ends[last - 1]
        powers, inverses = power_tables(int(stop - base) + 1)
        sums = np.zeros(stop - base + 1, dtype=np.uint64)
        np.cumsum(_FOLDED[data[base:stop]] * powers[: stop - base], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mix((sums[e] - sums[s]) * inverses[s])
        first = last
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the offsets of each text's words among them."""
    starts, ends = word_bounds(data, offsets)
    return hashes_at(data, starts, ends), np.searchsorted(starts, offsets)
