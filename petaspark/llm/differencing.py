"""Karmarkar-Karp multiway differencing: numbers split into groups with nearly equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def balanced_groups(sizes: np.ndarray, groups: int) -> np.ndarray:
    """The group, from 0, of each of ``sizes``.

    Every number starts as a partial partition with all other groups empty.  The two partitions
    whose largest and smallest sums lie furthest apart are merged, the largest sums of one with
    the smallest of the other, until one partition is left.
    """
    heap, merges = [], []
    for i in np.argsort(-sizes, kind="stable"):
        sums = np.zeros(groups, np.int64)
        sums[0] = sizes[i]
        heap.append((-int(sizes[i]), int(i), sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, falling = heapq.heappop(heap)
        _, second, rising = heapq.heappop(heap)
        sums = falling + rising[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((first, second, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums - sums[-1]))
    place = {len(sizes) + len(merges) - 1 if merges else 0: np.arange(groups)}
    for node in range(len(merges) - 1, -1, -1):
        first, second, order = merges[node]
        at = np.empty(groups, np.int64)
        at[order] = place.pop(len(sizes) + node)
        place[first], place[second] = at, at[::-1]
    return np.array([place[i][0] for i in range(len(sizes))], np.int64)


def windows_within(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each of ``sizes``: near-equal windows, one more as long as any exceeds ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced_groups(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1
