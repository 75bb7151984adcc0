"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values; each side of a split needs at least ``min_leaf_rows``."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its value for the node's ``feature`` exceeds the ``threshold``, which is infinite
    for nodes that don't split. Its log odds are ``bias`` plus the sum of its ``leaf`` values across all trees.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of ``features``, vectorized across rows and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return _sigmoid(
            self.bias + self.leaf[trees, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps. With no training rows, it always predicts 0.5."""
    num_leaves = 2**params.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((params.trees, num_leaves - 1), np.int64),
        threshold=np.full((params.trees, num_leaves - 1), np.inf),
        leaf=np.zeros((params.trees, num_leaves)),
    )
    if not len(labels):
        return forest

    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in features.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    rows = np.arange(len(labels))
    log_odds = np.full(len(labels), forest.bias)
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        probs = _sigmoid(log_odds)
        gradient = labels - probs
        hessian = probs * (1 - probs)
        sampled_features = rng.permutation(len(bin_edges))[
            : max(1, round(params.feature_share * len(bin_edges)))
        ]
        node = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            best_index, split_bin = _find_best_splits(
                binned[sampled_features], node, 2**level, gradient, hessian, params
            )
            feature = sampled_features[best_index]
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.feature[tree, level_nodes], forest.threshold[tree, level_nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        newton_steps = np.bincount(node, gradient, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + params.l2
        )
        forest.leaf[tree] = params.learning_rate * newton_steps
        log_odds += forest.leaf[tree, node]
    return forest


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the upper edges of quantile bins as midpoints between observed values. The last is always infinite."""
    distinct = np.append(np.unique(column), np.inf)
    upper_indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    return np.pad(
        (distinct[upper_indices] + distinct[upper_indices + 1]) / 2,
        (0, num_bins - len(upper_indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and split bin for each node in a level.

    The split bin is the last bin sent to the left child. If no split has positive gain, it is the final bin.
    """
    histogram_indices = node * params.bins + binned

    def compute_split_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * params.bins).reshape(
                num_nodes, -1
            )
            for indices in histogram_indices
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    score = (
        compute_split_sums(gradient) ** 2 / (compute_split_sums(hessian) + params.l2)
    ).sum(axis=0)
    is_valid_split = compute_split_sums(None).min(axis=0) >= params.min_leaf_rows
    gain = np.where(is_valid_split, score - score[:, :, -1:], 0).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
