"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is the L2 penalty that shrinks low-weight leaves to 0."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row; node n has children 2n+1 and 2n+2.

    A node that does not split has an infinite threshold, which routes every row to its left child.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's class 1 probability, traversing all trees together level by level."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            feature_values = np.take_along_axis(
                features, self.feature[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree, node])
        return _logistic(
            self.prior + self.leaf_value[tree, node - n_internal].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimise log loss with one Newton step per tree. With no rows, the model predicts 0.5."""
    n_leaves = 2**params.depth
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((params.trees, n_leaves - 1), np.intp),
        threshold=np.full((params.trees, n_leaves - 1), np.inf),
        leaf_value=np.zeros((params.trees, n_leaves)),
    )
    if not len(labels):
        return forest

    edges = np.array([_bin_edges(values, params.bins) for values in features.T])
    binned = np.array([np.searchsorted(*column) for column in zip(edges, features.T)])
    rows = np.arange(len(labels))
    margin = np.full(len(labels), forest.prior)
    for tree in range(params.trees):
        probability = _logistic(margin)
        residual = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, n_nodes, residual, hessian, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.feature[tree, level] = feature
            forest.threshold[tree, level] = edges[feature, split_bin]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        regularised_hessian = np.bincount(node, hessian, n_leaves) + params.ridge
        step = (
            params.learning_rate
            * np.bincount(node, residual, n_leaves)
            / regularised_hessian
        )
        forest.leaf_value[tree] = step
        margin += step[node]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = params.bins
    flat_bins = node * n_bins + binned
    histograms = [
        [
            np.bincount(idx, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for idx in flat_bins
        ]
        for weights in (residual, hessian, None)
    ]
    left = np.cumsum(histograms, axis=-1).swapaxes(1, 2)
    parent = left[..., -1:]
    right = parent - left

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.ridge)

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gain = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        n_nodes, -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, n_bins - 1)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
