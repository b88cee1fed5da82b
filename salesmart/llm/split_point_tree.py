"""A multiway tree over vectors that rules out whole branches by ranges of distances.

Each node has a few split points, and every vector belongs to the branch of the nearest one.  For each
split point and each branch, the node keeps the least and greatest distance from the point to the
branch's vectors.  A search for vectors within a ring around a query measures the distance to each
split point and drops every branch whose ranges the ring cannot meet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Split points of a node.
WAYS = 12
#: Room for rounding in distances, which are compared in double precision.
SLACK = 1e-6


@dataclass
class Node:
    """Split points, and what each branch is: another node, or a leaf by its number."""

    points: np.ndarray
    branches: list[Node | int]
    first: int
    #: least[i, j] and greatest[i, j]: distances from point i to the vectors of branch j.
    least: np.ndarray = field(default=None)
    greatest: np.ndarray = field(default=None)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of a to every row of b."""
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class SplitPointTree:
    """Built on a sample; ranges come from all vectors (see `measure` and `set_ranges`)."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 11):
        self.leaves = 0
        self.branches = 0
        self.nodes: list[Node] = []
        self.leaf_size = leaf_size
        self.random = np.random.default_rng(seed)
        self.root = self._build(np.unique(sample, axis=0).astype(np.float64))
        #: Least and greatest squared length of each branch's vectors; a branch without vectors has none.
        self.lengths = np.empty((0, 2))

    def _build(self, sample: np.ndarray) -> Node | int:
        if len(sample) <= max(self.leaf_size, WAYS):
            self.leaves += 1
            return self.leaves - 1
        points = self._far_apart(sample)
        node = Node(points, [], self.branches)
        self.branches += len(points)
        self.nodes.append(node)
        nearest = distances(sample, points).argmin(1)
        node.branches = [self._build(sample[nearest == k]) for k in range(len(points))]
        return node

    def _far_apart(self, sample: np.ndarray) -> np.ndarray:
        """Split points, each the farthest from those before among a few times as many random vectors."""
        some = sample[self.random.choice(len(sample), min(len(sample), 4 * WAYS), replace=False)]
        chosen = [0]
        gap = distances(some, some[:1])[:, 0]
        while len(chosen) < min(WAYS, len(some)):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(some, some[chosen[-1:]])[:, 0])
        return some[chosen]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out = np.zeros(len(vectors), dtype=np.int64)
        self._descend(self.root, vectors, np.arange(len(vectors)), out, None)
        return out

    def measure(self, vectors: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
        """Ranges of these vectors: (branch, split point) to the least and greatest distance.

        Split point -1 stands for the vectors' squared lengths.  Ranges of different vectors combine by
        their least and greatest figures.
        """
        found: dict[tuple[int, int], tuple[float, float]] = {}
        self._descend(self.root, vectors, np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64), found)
        return found

    def _descend(self, node: Node | int, vectors, rows, leaves, found) -> None:
        if isinstance(node, int):
            leaves[rows] = node
            return
        gaps = distances(vectors[rows], node.points)
        nearest = gaps.argmin(1)
        for k, below in enumerate(node.branches):
            here = nearest == k
            if not here.any():
                continue
            if found is not None:
                squares = (vectors[rows[here]] ** 2).sum(1)
                found[node.first + k, -1] = (float(squares.min()), float(squares.max()))
                for i, (low, high) in enumerate(zip(gaps[here].min(0).tolist(), gaps[here].max(0).tolist())):
                    found[node.first + k, i] = (low, high)
            self._descend(below, vectors, rows[here], leaves, found)

    def set_ranges(self, ranges: list[tuple[int, int, float, float]]) -> None:
        """Take the combined ranges of all vectors: (branch, split point, least, greatest)."""
        low = np.full((self.branches, WAYS + 1), np.inf)
        high = np.full((self.branches, WAYS + 1), -np.inf)
        for branch, point, least, greatest in ranges:
            low[branch, point], high[branch, point] = least, greatest
        self.lengths = np.stack([low[:, -1], high[:, -1]], axis=1)
        for node in self.nodes:
            ways = len(node.points)
            node.least = low[node.first : node.first + ways, :ways].T
            node.greatest = high[node.first : node.first + ways, :ways].T

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that may hold a vector whose inner product with a query lies between low and high.

        Returns aligned arrays: rows of queries, and leaves.  No leaf with such a vector is left out.
        """
        rows, leaves = [], []
        waiting = [(self.root, np.arange(len(queries)))]
        squares = (queries**2).sum(1)
        while waiting:
            node, own = waiting.pop()
            if isinstance(node, int):
                rows.append(own)
                leaves.append(np.full(len(own), node))
                continue
            gaps = distances(queries[own], node.points)
            for k, below in enumerate(node.branches):
                shortest, longest = self.lengths[node.first + k] if len(self.lengths) else (np.inf, -np.inf)
                if shortest > longest:
                    continue
                # An inner product s of vectors a and x gives the squared distance |a|^2 + |x|^2 - 2 s.
                inner = np.sqrt(np.maximum(squares[own] + shortest - 2 * high[own], 0)) - SLACK
                outer = np.sqrt(np.maximum(squares[own] + longest - 2 * low[own], 0)) + SLACK
                nearest = np.maximum(gaps - node.greatest[:, k], node.least[:, k] - gaps).max(1)
                farthest = (gaps + node.greatest[:, k]).min(1)
                meets = (nearest <= outer) & (farthest >= inner) & (squares[own] + longest - 2 * low[own] >= -SLACK)
                if meets.any():
                    waiting.append((below, own[meets]))
        return (np.concatenate(rows), np.concatenate(leaves)) if rows else (np.zeros(0, int), np.zeros(0, int))
