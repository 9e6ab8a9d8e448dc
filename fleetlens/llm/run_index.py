"""A run-length index of a text: what repeats where, from the runs of its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes) in lexicographic order, by doubling the compared length."""
    padded = np.concatenate([text.astype(np.uint64), np.zeros(8, np.uint64)])
    keys = np.zeros(text.size, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | padded[k : k + text.size]
    length = 8
    while True:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(text.size, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == text.size:
            return order
        after = np.zeros(text.size, np.int64)
        after[: text.size - length] = rank[length:]
        keys = rank.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)
        length *= 2


class RunIndex:
    """The transform's runs with one sample at each run's head.

    A sample holds a place in the text, the place of the suffix ordered just before it, and how
    far both agree. Within a run, both places move on together, so the samples give the
    matching statistics of the whole text when it is streamed from left to right. Repetitive
    texts have few runs, and the index grows with these, not with the text.
    """

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]
        heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]) | (order == 0) | (np.roll(order, 1) == 0))
        heads = heads[heads > 0]
        place, other = order[heads], order[heads - 1]
        by_place = np.argsort(place)
        self.places, self.others = place[by_place], other[by_place]
        self.agree = self._agreement(text)
        self.size = text.size

    def _agreement(self, text: np.ndarray) -> np.ndarray:
        """How many bytes each sample's two suffixes have in common."""
        agree = np.zeros(self.places.size, np.int64)
        active = np.arange(self.places.size)
        ended = np.concatenate([text, np.zeros(1, text.dtype)])
        step = 0
        while active.size:
            a, b = self.places[active] + step, self.others[active] + step
            inside = (a < text.size) & (b < text.size)
            same = inside & (ended[np.minimum(a, text.size)] == ended[np.minimum(b, text.size)])
            active = active[same]
            agree[active] += 1
            step += 1
        return agree

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For every place: the place of the suffix ordered before it, and the length on which they agree."""
        places = np.arange(self.size)
        sample = np.searchsorted(self.places, places, side="right") - 1
        moved = places - self.places[np.maximum(sample, 0)]
        length = np.where(sample >= 0, self.agree[np.maximum(sample, 0)] - moved, 0)
        return self.others[np.maximum(sample, 0)] + moved, np.maximum(length, 0)

    def repeats(self, length: int) -> np.ndarray:
        """A class for every place; places whose next ``length`` bytes are equal share one."""
        other, agree = self.matching_statistics()
        first = np.where(agree >= length, other, np.arange(self.size))
        while True:
            further = first[first]
            if np.array_equal(further, first):
                return first
            first = further
