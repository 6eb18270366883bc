"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    ``feature_share`` is the fraction of features sampled per tree, and ``ridge`` is the L2 penalty on leaf values.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    feature_share: float = 0.5
    ridge: float = 2.0
    seed: int = 42


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    An example goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorised over examples and trees, one level at a time."""
        trees = np.arange(len(self.features))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(examples), len(trees)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(examples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    indices = indices[indices < len(distinct) - 1]
    return np.pad(
        (distinct[indices] + distinct[indices + 1]) / 2,
        (0, n_bins - len(indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left-child bin, from histograms indexed by node, feature, bin."""
    left_g = gradients.cumsum(axis=2)
    left_h = hessians.cumsum(axis=2)
    sum_g = left_g[:, :, -1:]
    sum_h = left_h[:, :, -1:]
    gains = (
        left_g**2 / (left_h + ridge)
        + (sum_g - left_g) ** 2 / (sum_h - left_h + ridge)
        - sum_g**2 / (sum_h + ridge)
    )
    n_nodes, _, n_bins = gains.shape
    split_features, split_bins = np.divmod(
        gains.reshape(n_nodes, -1).argmax(axis=1), n_bins
    )
    return split_features, np.where(
        gains.max(axis=(1, 2)) > 1e-9, split_bins, n_bins - 1
    )


def fit_boosted_trees(
    examples: np.ndarray, labels: np.ndarray, bias: float, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees level by level, minimising logistic loss with Newton steps from the initial log odds ``bias``."""
    edges = np.array([_bin_edges(column, settings.bins) for column in examples.T])
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, examples.T)
        ]
    )
    n_leaves = 2**settings.depth
    rng = np.random.default_rng(settings.seed)
    features = np.zeros((settings.trees, n_leaves - 1), np.int64)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((settings.trees, n_leaves))
    logits = np.full(len(labels), bias)
    for tree in range(settings.trees):
        probabilities = _sigmoid(logits)
        derivatives = probabilities - labels, probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(settings.feature_share * len(edges)))
        ]
        node = np.zeros(len(labels), np.int64)
        for n_nodes in (2**level for level in range(settings.depth)):
            bin_ids = node * settings.bins + binned[sampled_features]
            histograms = [
                np.stack(
                    [
                        np.bincount(ids, deriv, n_nodes * settings.bins).reshape(
                            n_nodes, -1
                        )
                        for ids in bin_ids
                    ],
                    1,
                )
                for deriv in derivatives
            ]
            best_indices, split_bins = _find_best_splits(*histograms, settings.ridge)
            split_features = sampled_features[best_indices]
            level_nodes = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level_nodes], thresholds[tree, level_nodes] = (
                split_features,
                edges[split_features, split_bins],
            )
            node = 2 * node + (
                binned[split_features[node], np.arange(len(labels))] > split_bins[node]
            )
        gradient, hessian = (
            np.bincount(node, deriv, n_leaves) for deriv in derivatives
        )
        leaves[tree] = -settings.learning_rate * gradient / (hessian + settings.ridge)
        logits += leaves[tree, node]
    return BoostedTrees(bias, features, thresholds, leaves)
