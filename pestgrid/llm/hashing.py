"""Words of many texts at once, as arrays of 64-bit hashes.

The texts of an Arrow column are one block of UTF-8 bytes. Word borders and a
polynomial hash of every word come from whole-array operations on that block, so
no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time, so that the arrays beside them stay small.
SLICE_BYTES = 4 << 20

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 2**64)

#: Byte classes: True where a byte separates words.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = np.ones(256, dtype=bool)  # separators of ASCII-letter and non-ASCII words
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20


class _Powers:
    """Powers of the radix and of its inverse, extended as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            self.up, self.down = (np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, r, dtype=np.uint64)))) for r in (_RADIX, _INVERSE))


_powers = _Powers()


def ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each range of a sequence of unsigned 64-bit values; equal ranges have equal hashes."""
    _powers.reach(len(values) + 1)
    summed = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers.up[:len(values)], out=summed[1:])
    return mixed((summed[end] - summed[start]) * _powers.down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive rows: ``hash``, byte ranges, and per row the range of its words."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # of row i: first[i]; its words end at first[i + 1]
    row: int  # place of the first row in the batch
    data: np.ndarray  # the bytes that the ranges point into

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of every word, counted from 0 in this slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``n`` words within a row, and the runs' hashes."""
        at = np.arange(len(self.hash) - n + 1) if len(self.hash) >= n else np.zeros(0, dtype=np.int64)
        row = self.rows()
        at = at[row[at] == row[at + n - 1]] if len(at) else at
        return at, ranges(self.hash, at, at + n)


def split(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE, fold: bool = False,
          slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of a text column, a slice of whole rows at a time; null is an empty text.

    ``fold`` lower-cases A-Z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        upto = min(upto, len(texts))
        yield _words(data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row], separators, fold, row)
        row = upto


def _words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold: bool, row: int) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A row's border splits words that touch across it.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    split_at = borders[inside[borders] & inside[borders + 1]]
    begins[split_at] = ends[split_at] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    values = _BYTE_VALUES[_FOLDED[data] if fold else data]
    return Words(ranges(values, start, end), start, end, np.searchsorted(start, offsets), row, data)
