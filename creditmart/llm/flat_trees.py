"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in level order: node ``n`` has children ``2n + 1`` and ``2n + 2``.
All rows therefore traverse all trees together, in one vectorised step per level. A node with no
useful split has an infinite threshold and routes every row to its left child.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_curvature: float = 0.25


@dataclass(frozen=True)
class FlatTrees:
    """A fitted model. Each array has one row per tree."""

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base_margin + self.leaves[trees, nodes - n_splits].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> FlatTrees:
    """Minimise log loss by Newton boosting. With no training rows, the model always predicts 0.5."""
    n_splits = 2**settings.depth - 1
    model = FlatTrees(
        base_margin=float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        ),
        features=np.zeros((settings.n_trees, n_splits), np.intp),
        thresholds=np.full((settings.n_trees, n_splits), np.inf),
        leaves=np.zeros((settings.n_trees, n_splits + 1)),
    )
    if not len(rows):
        return model
    edges = np.array([_bin_edges(column, settings.bins) for column in rows.T])
    binned = np.array(
        [col_edges.searchsorted(column) for col_edges, column in zip(edges, rows.T)]
    )
    margins = np.full(len(rows), model.base_margin)
    for tree in range(settings.n_trees):
        predicted = sigmoid(margins)
        grad_hess = np.array([labels - predicted, predicted * (1 - predicted)])
        nodes = np.zeros(len(rows), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            features, split_bins = _best_splits(
                binned, nodes, n_nodes, grad_hess, settings
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        residual, hessian = (
            np.bincount(nodes, weights, n_splits + 1) for weights in grad_hess
        )
        model.leaves[tree] = settings.learning_rate * residual / (hessian + settings.l2)
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next observed value."""
    sorted_values = np.append(np.sort(values.astype(float)), np.inf)
    quantiles = sorted_values[(np.arange(1, n_bins + 1) * len(values) - 1) // n_bins]
    return (
        quantiles + sorted_values[sorted_values.searchsorted(quantiles, "right")]
    ) / 2


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the best split feature and the left child's last bin."""
    n_bins = settings.bins
    hist_indices = nodes * n_bins + binned
    histograms = [
        [np.bincount(idx, w, n_nodes * n_bins) for idx in hist_indices]
        for w in grad_hess
    ]
    left = (
        np.reshape(histograms, (2, len(binned), n_nodes, n_bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid = np.minimum(left[1], (total - left)[1]) >= settings.min_leaf_curvature
    gains = (is_valid * (score(left) + score(total - left) - score(total))).reshape(
        n_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)
