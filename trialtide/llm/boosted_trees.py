"""Histogram gradient boosting for binary classification, with trees stored in three flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size, learning rate and regularization."""

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 256
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_hessian: float = 0.1


class Forest(NamedTuple):
    """Complete binary trees stored contiguously, each in 1-based heap order.

    A row moves from node `n` to `2n + 1` if its feature exceeds the threshold, otherwise to `2n`.
    A node that does not split has an infinite threshold.
    """

    depth: int
    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over rows and trees at each level."""
        n_leaves = 1 << self.depth
        tree_offsets = np.arange(0, len(self.leaves), n_leaves)
        rows = np.arange(len(matrix))[:, None]
        nodes = np.ones((len(matrix), len(tree_offsets)), np.intp)
        for _ in range(self.depth):
            flat_idx = tree_offsets + nodes
            nodes = 2 * nodes + (
                matrix[rows, self.features[flat_idx]] > self.thresholds[flat_idx]
            )
        return _sigmoid(
            self.base + self.leaves[tree_offsets + nodes - n_leaves].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges midway from each quantile to the next value; infinite for unused bins."""
    distinct = np.unique(values)
    split_idx = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        split_idx = np.intersect1d(split_idx, np.searchsorted(distinct, quantiles))
    edges = np.full(n_bins, np.inf)
    edges[: len(split_idx)] = (distinct[split_idx] + distinct[split_idx + 1]) / 2
    return edges


def fit_forest(
    matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit trees by Newton boosting on log loss. With no training rows, the model predicts 0.5."""
    edges = np.array([_bin_edges(column, config.n_bins) for column in matrix.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, matrix.T)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    shape = config.n_trees, 1 << config.depth
    features = np.zeros(shape, np.intp)
    thresholds = np.full(shape, np.inf)
    leaves = np.zeros(shape)
    rows = np.arange(len(labels))
    for tree in range(config.n_trees):
        probabilities = _sigmoid(margins)
        derivatives = probabilities - labels, probabilities * (1 - probabilities)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 1 << np.arange(config.depth):
            feature, split_bin = _best_splits(bins, nodes, n_nodes, derivatives, config)
            features[tree, n_nodes : 2 * n_nodes] = feature
            thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, values, shape[1]) for values in derivatives
        )
        leaves[tree] = -config.learning_rate * gradient / (hessian + config.l2)
        margins += leaves[tree, nodes]
    return Forest(
        config.depth, base_margin, features.ravel(), thresholds.ravel(), leaves.ravel()
    )


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level.

    If no split has a positive gain, all bins go to the left child.
    """
    n_bins = config.n_bins
    histograms = np.array(
        [
            [np.bincount(flat_idx, values, n_nodes * n_bins) for values in derivatives]
            for flat_idx in bins + nodes * n_bins
        ]
    ).reshape(len(bins), 2, n_nodes, n_bins)
    left = histograms.transpose(1, 2, 0, 3).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        g**2 / (h + config.l2) for g, h in (left, right, parent)
    )
    is_valid = np.minimum(left[1], right[1]) >= config.min_leaf_hessian
    gains = ((left_score + right_score - parent_score) * is_valid).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, n_bins - 1)
