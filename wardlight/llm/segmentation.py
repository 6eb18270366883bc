"""Subword segmentation lattices and the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.tokens import places


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an arc per matching piece."""

    sizes: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations, per model, using the forward algorithm.

        ``log_probs`` has a row per piece and a column per model; the result has a row per word.
        """
        forward = self._sweep(
            self.sources, self.targets, places(self.sizes + 1), log_probs
        )
        return forward[np.cumsum(self.sizes + 1) - 1]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under a single model, weighted by ``word_counts``."""
        node_counts = self.sizes + 1
        weights = log_probs[:, None]
        word_ids = np.repeat(np.arange(len(node_counts)), node_counts)
        positions = places(node_counts)
        forward = self._sweep(self.sources, self.targets, positions, weights)[:, 0]
        backward = self._sweep(
            self.targets, self.sources, self.sizes[word_ids] - positions, weights
        )[:, 0]
        arc_log_probs = (
            forward[self.sources] + log_probs[self.pieces] + backward[self.targets]
        )
        arc_word_ids = word_ids[self.sources]
        posteriors = np.exp(
            arc_log_probs - forward[np.cumsum(node_counts) - 1][arc_word_ids]
        )
        return np.bincount(
            self.pieces, posteriors * word_counts[arc_word_ids], len(log_probs)
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path scores into each node. Each step is vectorised across words."""
        order = np.argsort(steps[targets] * len(steps) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        arc_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        unique_targets = targets[arc_offsets[:-1]]
        totals = np.zeros((len(steps), weights.shape[1]))
        for start, end in pairwise(
            np.flatnonzero(
                np.diff(steps[unique_targets], prepend=-1, append=-1)
            ).tolist()
        ):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            path_scores = totals[sources[arcs]] + weights[pieces[arcs]]
            totals[unique_targets[start:end]] = np.logaddexp.reduceat(
                path_scores, arc_offsets[start:end] - arcs.start
            )
        return totals


@dataclass(frozen=True)
class PieceTrie:
    """Vocabulary trie. Node ``i + 1`` has incoming edge ``edges[i] = 256 * parent + byte`` and piece id ``pieces[i]``."""

    edges: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        piece_ids = {piece: index for index, piece in enumerate(pieces)}
        prefixes = {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate([b"", *sorted_prefixes])}
        edges = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in sorted_prefixes]
        return cls(
            np.array(edges),
            np.array(
                [piece_ids.get(prefix, -1) for prefix in sorted_prefixes], np.int32
            ),
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice for a non-empty array of words. Each word gets a leading space, as in running text."""
        data = np.frombuffer(
            b" " + b" ".join(np.asarray(words.cast(pa.binary()))), np.uint8
        )
        sizes = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        bytes_left = np.repeat(sizes, sizes) - places(sizes)
        byte_to_node = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)
        starts = np.arange(len(data))
        trie_nodes = np.zeros(len(data), np.int64)
        arcs = []
        while len(starts):
            length = len(arcs) + 1
            edge_keys = 256 * trie_nodes + data[starts + length - 1]
            edge_ids = np.searchsorted(self.edges, edge_keys).clip(
                max=len(self.edges) - 1
            )
            is_prefix = self.edges[edge_ids] == edge_keys
            is_piece = is_prefix & (self.pieces[edge_ids] >= 0)
            sources = byte_to_node[starts[is_piece]]
            arcs.append((sources, sources + length, self.pieces[edge_ids[is_piece]]))
            can_extend = is_prefix & (bytes_left[starts] > length)
            starts = starts[can_extend]
            trie_nodes = edge_ids[can_extend] + 1
        return Lattice(sizes, *map(np.concatenate, zip(*arcs)))
