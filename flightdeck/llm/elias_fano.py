"""Elias-Fano coding of non-decreasing numbers, read by many positions at once."""

from __future__ import annotations

import mmap

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy of ``values`` in memory-mapped pages of its own, outside the process heap."""
    pages = mmap.mmap(-1, max(1, values.nbytes))
    pages.write(np.ascontiguousarray(values).view(np.uint8).data)
    return np.frombuffer(pages, values.dtype, len(values))


class EliasFano:
    """Each number's low bits are stored as they are, its high bits in unary."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        top = int(values[-1]) if n else 0
        # Whole bytes of low bits keep them addressable.
        self.shift = next(s for s in (0, 8, 16, 32) if s == 32 or top >> s <= 4 * n + 64)
        kind = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32}[self.shift]
        values = values.astype(np.uint64)
        self.low = mapped((values & np.uint64((1 << self.shift) - 1)).astype(kind) if self.shift else np.zeros(0, kind))
        place = (values >> np.uint64(self.shift)) + np.arange(n, dtype=np.uint64)
        bits = np.zeros((int(place[-1]) // 64 + 1 if n else 1) * 64, np.uint8)
        bits[place] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.high = mapped(words)
        self.before = mapped(np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        word = np.searchsorted(self.before, i, side="right") - 1
        rank = i - self.before[word]
        rest = self.high[word]
        place = np.zeros(len(i), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the stretch that holds the bit of this rank
            inside = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = inside <= rank
            rank = np.where(skip, rank - inside, rank)
            rest = np.where(skip, rest >> np.uint64(width), rest)
            place += np.where(skip, np.uint64(width), np.uint64(0))
        value = (word.astype(np.int64) * 64 + place.astype(np.int64) - i) << self.shift
        return value + self.low[i] if self.shift else value
