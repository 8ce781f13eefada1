"""T-occurrence search: which sets of a block share enough elements with a given set.

Every element has the list of the sets that hold it. To find the sets that occur
in at least T of a query's lists, the longest lists are put aside, the short ones
are merged, and only sets frequent enough among those are looked up in the long
lists by binary search (the DivideSkip plan).
"""

from __future__ import annotations

import numpy as np

#: How strongly the length of the longest list moves lists from probing to merging.
MERGE_BIAS = 0.01


class SetBlock:
    """Sets given as ``elements`` (concatenated, each set without repeats) and their ``sizes``."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes.astype(np.int64), percent
        self.begins = np.concatenate(([0], np.cumsum(self.sizes)))
        _, self.lists = np.unique(elements, return_inverse=True)
        self.left = np.ones(len(sizes), bool)
        self._index()

    def _index(self) -> None:
        """Lists of the sets that are still ``left``, as sorted pairs of list and set."""
        sets = np.repeat(np.arange(len(self.sizes)), self.sizes)
        kept = self.left[sets]
        self.pairs = np.sort(self.lists[kept] * len(self.sizes) + sets[kept])
        counts = np.bincount(self.lists[kept], minlength=self.lists.max(initial=-1) + 1)
        self.ends = np.cumsum(counts)
        self.lengths = counts
        self.indexed = int(self.left.sum())

    def linked(self, query: int) -> np.ndarray:
        """Sets left whose Jaccard similarity to set ``query`` is ``percent`` or more."""
        lists = self.lists[self.begins[query]:self.begins[query + 1]]
        lengths = self.lengths[lists]
        size, least = len(lists), -(-self.percent * len(lists) // 100)
        lists, lengths = lists[lengths > 0], lengths[lengths > 0]
        if len(lists) < least or not size:
            return np.empty(0, np.int64)
        order = np.argsort(lengths, kind="stable")
        aside = min(least - 1, int(least / (MERGE_BIAS * np.log2(lengths[order[-1]] + 1) + 1)))
        short, long = order[:len(order) - aside], lists[order[len(order) - aside:]]
        taken = lengths[short]
        first = np.repeat(self.ends[lists[short]] - taken - np.cumsum(taken) + taken, taken)
        merged = self.pairs[first + np.arange(taken.sum())] % len(self.sizes)
        found, shared = np.unique(merged, return_counts=True)
        fit = (shared >= least - aside) & self.left[found] & (
            100 * np.minimum(self.sizes[found], size) >= self.percent * np.maximum(self.sizes[found], size))
        found, shared = found[fit], shared[fit]
        if len(found) and len(long):
            probes = long[:, None] * len(self.sizes) + found
            at = np.minimum(np.searchsorted(self.pairs, probes), len(self.pairs) - 1)
            shared = shared + (self.pairs[at] == probes).sum(0)
        return found[100 * shared >= self.percent * (size + self.sizes[found] - shared)]

    def components(self) -> np.ndarray:
        """For each set, the first set it is linked with, directly or through others.

        A set that is reached leaves the lists: one link into a component is enough.
        """
        root = np.arange(len(self.sizes))
        for start in range(len(self.sizes)):
            if not self.left[start]:
                continue
            self.left[start] = False
            waiting = [start]
            while waiting:
                new = self.linked(waiting.pop())
                self.left[new] = False
                root[new] = start
                waiting += new.tolist()
                if self.indexed > 64 and self.left.sum() * 2 < self.indexed:
                    self._index()
        return root
