"""Minimal perfect hashing: n known keys to the numbers 0 to n - 1, in a few bits a key.

Each level has a bit for every slot that exactly one of its keys hashes to; keys that
collide go on to the next level. A key's number is the count of bits before its own.
"""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Slots a key at each level.
_ROOM = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = (keys + np.uint64(level + 1)) * _FACTOR
    h = (h ^ (h >> np.uint64(31))) * _FACTOR
    return (h ^ (h >> np.uint64(29))) % np.uint64(size)


class PerfectHash:
    """Numbers for distinct unsigned 64-bit keys; other keys get a number too, or -1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        ones = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = _ROOM * len(keys) // 64 * 64 + 64
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, "<u8"), *levels]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        base = 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = _slots(keys[left], level, size)
            word, bit = base + (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            here = (self.bits[word] >> bit) & np.uint64(1) == 1
            lower = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self.before[word] + np.bitwise_count(lower))[here]
            left = left[~here]
            base += size // 64
        return found
