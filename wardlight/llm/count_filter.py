"""A log-frequency Bloom filter (Talbot and Osborne, 2007), which approximates key counts without storing keys.

A count ``c`` is quantised to the level ``1 + floor(log2 c)``, and its key is inserted once for each
level up to that one. A lookup probes successive levels until the first miss. Levels are never
underestimated, and each level of overestimation requires another false positive. Most n-grams occur
once, so they need only one insertion.
"""

from __future__ import annotations

import numpy as np

from wardlight.llm import bloom
from wardlight.llm.tokens import extend_hashes

_MAX_LEVEL = 63

# Midpoint of the count range represented by each level.
_EXPECTED_COUNTS = np.array(
    [0.0, *(0.75 * 2.0**level - 0.5 for level in range(1, _MAX_LEVEL + 1))]
)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    return _EXPECTED_COUNTS[levels]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from distinct ``keys`` and their positive ``counts``, and return its cell array."""
    levels = quantise(counts)
    cells = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        bloom.insert(cells, extend_hashes(keys, np.uint64(level)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return cells


def lookup_levels(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key. Keys that were never inserted get 0, except for false positives."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    level, n_levels = 1, 1
    # Few keys match beyond the first levels, so higher levels are probed in batches.
    while len(active_indices) and level <= _MAX_LEVEL:
        probes = extend_hashes(
            keys[active_indices, None],
            np.arange(level, level + n_levels, dtype=np.uint64),
        )
        consecutive_hits = np.logical_and.accumulate(
            bloom.contains(cells, probes.ravel()).reshape(probes.shape).T
        )
        levels[active_indices] += consecutive_hits.sum(axis=0, dtype=np.uint8)
        active_indices = active_indices[consecutive_hits[-1]]
        level = level + n_levels
        n_levels = 2 * n_levels
    return levels
