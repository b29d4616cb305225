"""Words and word shingles of whole texts as numpy arrays, many documents at a time.

A word is a maximal run of bytes other than space and 0x09-0x0D. Multi-byte UTF-8
characters never contain those bytes, so the split is the same as on characters.
Hashes depend on content alone: every task and every run computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_SHIFTS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash base, extended when a longer text comes."""

    def __init__(self) -> None:
        self.size = 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
            self.up, self.down = _powers(_BASE, self.size), _powers(_INVERSE, self.size)
        return self.up, self.down


_tables = _Tables()


def raw_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text makes a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


class Windows:
    """Hashes of byte ranges of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self._down = _tables.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each range of ``length`` bytes, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n else np.zeros(0, np.uint64)


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of words of each document."""
    inside = np.r_[~_IS_SPACE[data], False]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    total = np.r_[0, np.cumsum(begins)]
    return total[offsets[1:]] - total[offsets[:-1]]


class Words:
    """The words of a run of documents: hash, document row and byte range of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = True):
        inside = ~_IS_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
        self.starts = np.flatnonzero(inside & (before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        self.hashes = Windows(data, fold_case).hashes(self.starts, self.ends)
        self.firsts = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.firsts)
        self.docs = np.repeat(np.arange(len(offsets) - 1), self.counts)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every window of ``n`` words within one document."""
        size = max(0, len(self.hashes) - n + 1)
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total += self.hashes[k : k + size] * _SHIFTS[k]
        whole = np.flatnonzero(self.docs[:size] == self.docs[n - 1 : n - 1 + size])
        return mix(total[whole]), whole

    def runs(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each place on, or of those up to the document's end."""
        up, down = _tables.upto(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up[: len(self.hashes)], out=sums[1:])
        ends = np.minimum(at + n, self.firsts[self.docs[at] + 1])
        return mix((sums[ends] - sums[at]) * down[at])
