"""Run-length compressed Burrows-Wheeler transform of a collection of short strings.

The transform lists the character before every suffix, with suffixes in sorted
order. In repetitive text it falls into few runs. Only where a run starts can the
match of a suffix with its neighbour in that order be longer than the match of the
suffix one place to its left promises. So matches are measured at run ends alone,
between the two suffixes sampled there, and streaming once through the text gives
the match lengths of all other places.
"""

from __future__ import annotations

import numpy as np

# Characters packed into one sort key, nine bits each, as 0 ends a string.
_PACKED = 7


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (0 to 256) in sorted order, by prefix doubling."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(_PACKED, text.dtype))).astype(np.int64)
    key = padded[:n].copy()
    for i in range(1, _PACKED):
        key = (key << 9) | padded[i:i + n]
    order = np.argsort(key)
    key = key[order]
    head = np.concatenate(([True], key[1:] != key[:-1]))
    rows = np.arange(n)
    rank = np.zeros(n + 1, np.int64)  # one place more: nothing follows the last suffix
    rank[order] = np.maximum.accumulate(np.where(head, rows, 0)) + 1
    known = _PACKED
    while True:
        # Suffixes alone in their group are in place; only the others are sorted further.
        rows = rows[~(head & np.concatenate((head[1:], [True])))]
        if not len(rows):
            return order
        places = order[rows]
        key = rank[places] * (n + 2) + rank[np.minimum(places + known, n)]
        again = np.argsort(key)
        order[rows] = places = places[again]
        key = key[again]
        head = np.concatenate(([True], key[1:] != key[:-1]))
        rank[places] = np.maximum.accumulate(np.where(head, rows, 0)) + 1
        known *= 2


def _common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the match of ``text`` from each place of ``a`` and of ``b``."""
    length = np.zeros(len(a), np.int64)
    # What follows the text equals nothing in it, so no match runs past the end.
    ended = np.append(text.astype("<i2"), np.full(4, -1, "<i2"))
    four = np.ndarray((len(text) + 1,), "<u8", ended, strides=(2,))
    for characters, step in ((four, 4), (ended, 1)):
        alive = np.arange(len(a))
        while len(alive):
            at = length[alive]
            alive = alive[characters[a[alive] + at] == characters[b[alive] + at]]
            length[alive] += step
    return length


class RunLengthIndex:
    """Index over strings given as one byte array and their lengths."""

    def __init__(self, content: np.ndarray, lengths: np.ndarray) -> None:
        ends = np.cumsum(lengths + 1) - 1
        self.starts = ends - lengths
        self.text = np.zeros(int(ends[-1]) + 1, np.int16)
        inside = np.ones(len(self.text), bool)
        inside[ends] = False
        self.text[inside] = content.astype(np.int16) + 1
        self.order = sorted_suffixes(self.text)
        before = np.where(self.order > 0, self.text[self.order - 1], -1)  # nothing precedes the first
        self.runs = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        # The suffixes on both sides of every border between runs.
        self.run_starts, self.run_ends = self.order[self.runs], self.order[self.runs - 1]

    def match_lengths(self) -> np.ndarray:
        """Longest match of every place in the text with the suffix sorted before its own."""
        reach = np.zeros(len(self.text), np.int64)
        reach[self.run_starts[1:]] = self.run_starts[1:] + _common_prefixes(
            self.text, self.run_starts[1:], self.run_ends[1:])
        places = np.arange(len(self.text))
        return np.maximum(np.maximum.accumulate(reach) - places, 0)

    def smallest_holder(self, owner: np.ndarray, length: int) -> np.ndarray:
        """For every place, the smallest ``owner`` of a string holding the next ``length`` bytes.

        ``owner`` has one value a string. Places with fewer bytes left in their string
        have no meaning here.
        """
        heads = np.flatnonzero(self.match_lengths()[self.order] < length)
        of_place = np.repeat(owner, np.diff(np.append(self.starts, len(self.text))))
        smallest = np.minimum.reduceat(of_place[self.order], heads)
        held = np.empty(len(self.text), owner.dtype)
        held[self.order] = np.repeat(smallest, np.diff(np.append(heads, len(self.order))))
        return held
