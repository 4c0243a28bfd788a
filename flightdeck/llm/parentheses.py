"""Ordered trees as balanced parentheses, searched through blocks of excess.

A tree is written in preorder: 1 enters a node, 0 leaves it.  The excess at a
place is the number of nodes then open.  Eight parentheses form a block, and a
binary tree over the blocks keeps the lowest excess of every range.  Excess moves
by one at a time, so the end of a subtree lies in the first range that falls low
enough, and all ranges before it are skipped.
"""

from __future__ import annotations

import numpy as np

# For every block of eight: its total excess, its lowest, and the first place at which
# the excess has fallen by 0, 1, ... 8 (8: nowhere).
_STEPS = 2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64) - 1
_RUNNING = np.cumsum(_STEPS, axis=1)
_TOTAL, _LOWEST = _RUNNING[:, -1], _RUNNING.min(axis=1)
_FALLS = np.stack([np.where(_LOWEST <= -n, (_RUNNING == -n).argmax(axis=1), 8) for n in range(9)], axis=1)


class BalancedParentheses:
    """A tree from its parentheses, an array of 1 and 0."""

    def __init__(self, bits: np.ndarray):
        # The last block is filled up with opening parentheses, which end no subtree.
        self.blocks = np.packbits(np.r_[bits, np.ones(-len(bits) % 8, bits.dtype)], bitorder="little")
        self.before = np.r_[0, np.cumsum(_TOTAL[self.blocks])]
        self.lowest = [self.before[:-1] + _LOWEST[self.blocks]]
        while len(self.lowest[-1]) > 1:
            level = self.lowest[-1]
            level = np.r_[level, np.full(len(level) % 2, np.iinfo(np.int64).max)]
            self.lowest.append(np.minimum(level[::2], level[1::2]))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Place of the closing parenthesis of every opening one in ``opens``."""
        used = opens % 8 + 1
        rest = (self.blocks[opens // 8].astype(np.int64) | 0xFF00) >> used & 0xFF
        out = opens + 1 + _FALLS[rest, 1]
        far = np.flatnonzero(_LOWEST[rest] > -1)
        at = opens[far] // 8 + 1
        goal = self.before[at] - (_TOTAL[rest] - used)[far] - 1  # the excess before the node was entered
        height = np.full(len(far), -1)
        for h, lowest in enumerate(self.lowest):  # up: an even range is the start of its parent, an odd one is tested
            test = np.flatnonzero((height < 0) & ((at % 2 == 1) | (len(lowest) == 1)))
            height[test[lowest[at[test]] <= goal[test]]] = h
            at = np.where(height < 0, (at + 1) // 2, at)
        for h in range(len(self.lowest) - 2, -1, -1):  # down: into the left half if that falls low enough
            down = np.flatnonzero(height > h)
            at[down] *= 2
            at[down] += self.lowest[h][at[down]] > goal[down]
        out[far] = 8 * at + _FALLS[self.blocks[at], self.before[at] - goal]
        return out
