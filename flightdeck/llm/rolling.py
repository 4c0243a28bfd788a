"""Hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span: a polynomial, taken from running sums."""
    sums = np.r_[np.uint64(0), np.cumsum(values * _powers(_STEP, len(values)), dtype=np.uint64)]
    return mixed((sums[ends] - sums[starts]) * _powers(_BACK, len(values) + 1)[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of the texts, and the number of words of each text."""
    data = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    word = np.r_[False, ~_BLANK[data], False]
    starts, ends = np.flatnonzero(~word[:-1] & word[1:]), np.flatnonzero(word[:-1] & ~word[1:])
    after = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return span_hashes(_BYTES[data], starts, ends), np.diff(np.r_[0, np.searchsorted(starts, after)])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` neighbouring values."""
    reach = 1
    low = values
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
