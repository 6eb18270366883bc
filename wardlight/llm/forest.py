"""Random-projection trees with a best-first search across the whole forest.

Each tree level projects onto one random direction, and each node splits its points at their median.
The *cost* of a leaf is the sum of squared distances from the query to the splits it must cross to
reach that leaf. A single priority queue orders the leaves of all trees by that cost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def random_directions(
    n_trees: int, depth: int, dimension: int, seed: int
) -> np.ndarray:
    """Sample a unit vector per tree and level, orthogonal within each tree as far as the dimension allows."""
    directions = np.random.default_rng(seed).standard_normal(
        (n_trees, dimension, depth)
    )
    for start in range(0, depth, dimension):
        directions[:, :, start : start + dimension] = np.linalg.qr(
            directions[:, :, start : start + dimension]
        ).Q
    return directions.transpose(0, 2, 1)


def split_at_medians(projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree from per-level projections, returning each node's threshold and each point's leaf."""
    thresholds = np.zeros(2 ** projections.shape[1])
    nodes = np.ones(len(projections), np.int64)
    for values in projections.T:
        by_value = np.argsort(values)
        by_node = np.argsort(
            nodes[by_value].astype(np.min_scalar_type(len(thresholds))), kind="stable"
        )
        sorted_values = values[by_value[by_node]]
        node_ids, sizes = np.unique(nodes, return_counts=True)
        starts = np.cumsum(sizes) - sizes
        thresholds[node_ids] = (
            sorted_values[starts + (sizes - 1) // 2]
            + sorted_values[starts + sizes // 2]
        ) / 2
        nodes = 2 * nodes + (values > thresholds[nodes])
    return thresholds, nodes - len(thresholds)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees. Node 1 is the root, and the children of node ``i`` are ``2i`` and ``2i + 1``."""

    directions: np.ndarray
    thresholds: np.ndarray

    @property
    def n_leaves(self) -> int:
        return self.thresholds.shape[1]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point, with one row per tree."""
        nodes = np.ones((len(self.directions), len(points)), np.int64)
        for level_directions in self.directions.transpose(1, 0, 2):
            nodes = 2 * nodes + (
                level_directions @ points.T
                > np.take_along_axis(self.thresholds, nodes, axis=1)
            )
        return nodes - self.n_leaves

    def costs(self, query: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the query's cost for each leaf in ``leaves``, which has one row per tree."""
        nodes = leaves + self.n_leaves
        costs = np.zeros(leaves.shape)
        for projection in (self.directions @ query).T[::-1]:
            margins = projection[:, None] - np.take_along_axis(
                self.thresholds, nodes // 2, axis=1
            )
            costs += margins**2 * ((margins > 0) != nodes % 2)
            nodes = nodes // 2
        return costs


class LeafSearcher:
    """Best-first search over a forest, reusable across queries."""

    def __init__(self, forest: Forest):
        self._directions = forest.directions
        self._n_leaves = forest.n_leaves
        self._thresholds = forest.thresholds.tolist()

    def cheapest_first(
        self, query: np.ndarray, max_cost: float = math.inf
    ) -> Iterator[tuple[float, int, int]]:
        """Yield ``(cost, tree, leaf)`` in ascending cost order for every leaf that costs at most ``max_cost``.

        Each descent pushes the sibling branches within ``max_cost`` onto the shared priority queue.
        """
        projections = (self._directions @ query).tolist()
        max_cost = float(max_cost)
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            thresholds = self._thresholds[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[node]
                node = 2 * node + (margin > 0)
                if (sibling_cost := cost + margin * margin) <= max_cost:
                    heapq.heappush(queue, (sibling_cost, tree, node ^ 1))
            yield cost, tree, node - self._n_leaves
