"""Minimal perfect hashing of 64-bit keys: ``n`` distinct keys get the numbers 0 to n - 1.

Each level has two places per key. Keys alone at their place are settled there; the others
move on to the next level. A key's number is the rank of its place among those taken.
"""

from __future__ import annotations

import numpy as np

from tarpit.llm.text import mixed

_SEED = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Holds under half a byte per key when stored; keys themselves are not kept, so a
    caller that looks up others must compare them with the keys it stored by number."""

    def __init__(self, sizes: list[int], places: bytes):
        self.sizes, self.places = sizes, places
        self._taken = np.unpackbits(np.frombuffer(places, dtype=np.uint8), count=sum(sizes)).astype(bool)
        self._rank = np.cumsum(self._taken, dtype=np.int32) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        left, levels = keys, []
        while len(left):
            at = _places(left, len(levels), 2 * len(left))
            levels.append(np.bincount(at, minlength=2 * len(left)) == 1)
            left = left[~levels[-1][at]]
        taken = np.concatenate(levels) if levels else np.empty(0, dtype=bool)
        return cls([len(level) for level in levels], np.packbits(taken).tobytes())

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; an unknown key gets anybody's, or -1."""
        found, left, before = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _places(keys[left], level, size) + before
            hit = self._taken[at]
            found[left[hit]] = self._rank[at[hit]]
            left, before = left[~hit], before + size
        return found


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys.astype(np.uint64) ^ mixed(_SEED * np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)
