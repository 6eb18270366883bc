"""Blocked Bloom filters for 64-bit keys. Each key maps to a single 64-bit cell, so a lookup is one memory access."""

from __future__ import annotations

import numpy as np

from wardlight.llm.tokens import mix64

_BITS_PER_KEY = 5


def get_cell_masks(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key."""
    hashes = mix64(keys)
    masks = np.zeros(len(keys), np.uint64)
    for probe in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> 6 * probe) & 63)
    return (((hashes >> 32) * np.uint64(n_cells)) >> 32).view(np.int64), masks


def insert(cells: np.ndarray, keys: np.ndarray) -> None:
    np.bitwise_or.at(cells, *get_cell_masks(keys, len(cells)))


def contains(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    indices, masks = get_cell_masks(keys, len(cells))
    return cells[indices] & masks == masks
