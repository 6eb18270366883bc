"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a small Hamming distance.

Each node splits points by Hamming distance to its vantage point. Points beyond the node's radius go
to the outer child and points within ``radius + max_distance`` go to the inner child, so points near
the boundary go to both. By the triangle inequality, if two points are within ``max_distance`` of each
other, their distances to the vantage point differ by at most ``max_distance``. They therefore share
a child at every split, and the subtrees can be searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 384
_VANTAGE_CANDIDATES = 4
_COMPARISON_BATCH_SIZE = 1 << 20

# Maximum fraction of a node's pairwise comparisons that may remain after a split.
_MAX_SPLIT_COST_RATIO = 0.95


def _split_points(
    points: np.ndarray, vantage: np.uint64, radius: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return points[distances <= radius + max_distance], points[distances > radius]


def _choose_split(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """Return the vantage point and radius that prune the most pairs, or None if the points are too close together.

    Candidates include random fingerprints as well as sampled points, since they split tight clusters better.
    """
    sample_points = points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]
    candidates = np.append(
        sample_points, rng.integers(2**64, size=_VANTAGE_CANDIDATES, dtype=np.uint64)
    )
    histograms = [
        np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + max_distance)
        for vantage in candidates
    ]
    cdf = np.cumsum(histograms, axis=1) / len(points)
    cost_ratios = cdf[:, max_distance:] ** 2 + (1 - cdf[:, :65]) ** 2
    best, radius = np.unravel_index(cost_ratios.argmin(), cost_ratios.shape)
    return (
        (candidates[best], int(radius))
        if cost_ratios[best, radius] <= _MAX_SPLIT_COST_RATIO
        else None
    )


def _compare_leaf(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    step = max(1, _COMPARISON_BATCH_SIZE // max(1, len(points)))
    for start in range(0, len(points), step):
        rest = points[start:]
        first, second = np.divmod(
            np.flatnonzero(np.bitwise_count(rest[:step, None] ^ rest) <= max_distance),
            len(rest),
        )
        if (is_ordered := first < second).any():
            yield np.column_stack([rest[first[is_ordered]], rest[second[is_ordered]]])


def find_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield batches of pairs of distinct ``points`` within ``max_distance``, with the earlier point first.

    A pair may be yielded more than once. The tree is traversed depth-first as it is built, so only
    one path is held in memory at a time.
    """
    rng, stack = np.random.default_rng(0), [points]
    while stack:
        node_points = stack.pop()
        if len(node_points) > _LEAF_SIZE and (
            split := _choose_split(node_points, max_distance, rng)
        ):
            stack += _split_points(node_points, *split, max_distance)
        else:
            yield from _compare_leaf(node_points, max_distance)


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree, with one shard per leaf.

    Node ``i`` has its inner child at ``insides[i]`` and its outer child at the next index. For leaves,
    ``insides[i]`` is 0. ``reach`` is the maximum Hamming distance between matching points.
    """

    vantages: np.ndarray
    radii: np.ndarray
    insides: np.ndarray
    reach: int

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, max_distance: int) -> ShardTree:
        """Split a sample into leaves of at most ``leaf_size`` where possible. Recall is exact for any sample."""
        rng = np.random.default_rng(0)
        stack = [(0, sample)]
        nodes = [(0, 0, 0)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and (
                split := _choose_split(points, max_distance, rng)
            ):
                nodes[node] = (*split, len(nodes))
                stack += enumerate(
                    _split_points(points, *split, max_distance), len(nodes)
                )
                nodes += [(0, 0, 0)] * 2
        vantages, radii, inner_ids = zip(*nodes)
        return cls(
            np.array(vantages, np.uint64),
            np.array(radii, np.int8),
            np.array(inner_ids, np.int32),
            max_distance,
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to shards, yielding ``(shard_id, points)`` for each non-empty shard."""
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if not len(node_points):
                continue
            if self.insides[node]:
                branches = _split_points(
                    node_points, self.vantages[node], int(self.radii[node]), self.reach
                )
                stack += enumerate(branches, self.insides[node])
            else:
                yield node, node_points
