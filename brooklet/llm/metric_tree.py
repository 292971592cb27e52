"""A geometric near-neighbour tree over a few integer points, with exact results.

A node holds some split points. Every other point hangs below its nearest split point, and the
node knows the range of distances from each split point to the points below each other one. A
query's distances to the split points then rule out whole subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 8
# Distances are square roots in double precision; a relative margin far above their rounding
# error keeps every subtree that could hold an equally near point.
MARGIN = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between the integer rows of ``a`` and of ``b``."""
    reach = max(int(np.abs(x).max(initial=0)) for x in (a, b))
    # Doubles add integers exactly below 2**53, and multiply matrices much faster.
    kind = np.float64 if 4 * a.shape[1] * reach**2 < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class _Node:
    splits: np.ndarray
    children: list[_Node | None]
    # Smallest and largest distance from split point i to the points below split point j.
    least: np.ndarray
    largest: np.ndarray


class MetricTree:
    def __init__(self, points: np.ndarray):
        self.points = points
        self._root = self._grow(np.arange(len(points)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of every query's nearest point and its squared distance; the lower index wins ties."""
        index = np.full(len(queries), len(self.points))
        squared = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(self._root, queries, np.arange(len(queries)), index, squared)
        return index, squared

    def _grow(self, members: np.ndarray) -> _Node:
        splits = self._spread(members)
        rest = np.setdiff1d(members, splits)
        squared = squared_distances(self.points[splits], self.points[rest])
        owner = squared.argmin(0)
        distance = np.sqrt(squared)
        below = [owner == k for k in range(len(splits))]
        return _Node(
            splits,
            [self._grow(rest[b]) if b.any() else None for b in below],
            np.stack([distance[:, b].min(1, initial=np.inf) for b in below], 1) * (1 - MARGIN),
            np.stack([distance[:, b].max(1, initial=0) for b in below], 1) * (1 + MARGIN),
        )

    def _spread(self, members: np.ndarray) -> np.ndarray:
        """Up to DEGREE members, each far from those before it, in ascending order."""
        chosen = [0]
        gap = squared_distances(self.points[members], self.points[members[:1]])[:, 0]
        while len(chosen) < min(DEGREE, len(members)):
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(self.points[members], self.points[members[chosen[-1:]]])[:, 0])
        return members[np.sort(chosen)]

    def _search(self, node: _Node, queries: np.ndarray, rows: np.ndarray, index: np.ndarray, squared: np.ndarray) -> None:
        if not len(rows):
            return
        found = squared_distances(queries[rows], self.points[node.splits])
        nearest = found.argmin(1)
        least = found[np.arange(len(rows)), nearest]
        entry = node.splits[nearest]
        better = (least < squared[rows]) | ((least == squared[rows]) & (entry < index[rows]))
        index[rows[better]], squared[rows[better]] = entry[better], least[better]
        low, high = np.sqrt(found) * (1 - MARGIN), np.sqrt(found) * (1 + MARGIN)
        # Below the nearest split point first: what is found there rules out more of the rest.
        for first in (True, False):
            for k, child in enumerate(node.children):
                if child is not None:
                    reach = np.sqrt(squared[rows])[:, None] * (1 + MARGIN)
                    possible = (low - node.largest[:, k] <= reach) & (node.least[:, k] - high <= reach)
                    self._search(child, queries, rows[((nearest == k) == first) & possible.all(1)], index, squared)
