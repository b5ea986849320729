"""Histogram-based gradient boosting for binary labels, with trees flattened into three arrays.

Models in this package are trained on a bounded sample and applied to the full corpus, so the
layout is optimised for inference: every tree is complete and stored in level order, and a batch
of rows traverses all trees at once, with one vectorised step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BIN_EDGES_PER_STRATEGY = 48
ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with one array row per tree.

    Node ``i`` branches to ``2i + 2`` if the feature exceeds its threshold, else to ``2i + 1``.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of the feature matrix."""
        matrix = np.ascontiguousarray(matrix, np.float32)
        trees, nodes = self.features.shape
        roots = np.arange(trees) * nodes
        leaf_offsets = np.arange(trees) * (nodes + 1) - nodes
        margins = np.full(len(matrix), self.prior)
        for start in range(0, len(matrix), ROWS_PER_BATCH):
            batch = matrix[start : start + ROWS_PER_BATCH]
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.zeros((len(batch), trees), np.intp)
            for _ in range(nodes.bit_length()):
                flat_index = node + roots
                values = batch.take(self.features.take(flat_index) + row_offsets)
                node += node + 1 + (values > self.thresholds.take(flat_index))
            margins[start : start + len(batch)] += self.leaves.take(
                node + leaf_offsets
            ).sum(axis=1)
        return margins

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each row of the feature matrix."""
        return _logistic(self.log_odds(matrix))


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.25,
    l2_penalty: float = 1.0,
    feature_fraction: float = 0.6,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps and L2-regularised leaf values.

    Each tree samples a random ``feature_fraction`` of the features, so no single feature dominates.
    With no training rows the model predicts 0.5; with one class it predicts close to that class.
    """
    matrix, labels = np.asarray(matrix, np.float32), np.asarray(labels, np.float64)
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (trees if len(labels) else 0, (1 << depth) - 1)
    features = np.zeros(shape, np.intp)
    thresholds = np.full(shape, np.inf, np.float32)
    leaves = np.zeros((shape[0], 1 << depth))
    edges = [_bin_edges(column) for column in matrix.T]
    bins = np.array(list(map(np.searchsorted, edges, matrix.T)), np.uint8)
    margins = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(seed)
    for tree in range(shape[0]):
        probs = _logistic(margins)
        gradient, hessian = labels - probs, probs * (1 - probs)
        candidates = rng.permutation(len(bins))[
            : max(1, round(feature_fraction * len(bins)))
        ]
        node = np.zeros(len(labels), np.intp)
        for width in (1 << level for level in range(depth)):
            histograms = _histograms(bins[candidates], node, width, gradient, hessian)
            best_candidate, split_bin = _find_best_splits(*histograms, l2_penalty)
            features[tree, width - 1 : 2 * width - 1] = feature = candidates[
                best_candidate
            ]
            thresholds[tree, width - 1 : 2 * width - 1] = np.array(edges)[
                feature, split_bin
            ]
            node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, stat, 1 << depth) for stat in (gradient, hessian)
        )
        leaves[tree] = learning_rate * grad_sum / (hess_sum + l2_penalty)
        margins += leaves[tree, node]
    return BoostedTrees(prior, features, thresholds, leaves)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges: quantiles for dense regions, equal-width for sparse ones."""
    values = values if len(values) else np.zeros(1)
    quantiles = np.quantile(
        values, np.linspace(0, 1, BIN_EDGES_PER_STRATEGY, endpoint=False)
    )
    uniform_edges = np.linspace(values.min(), values.max(), BIN_EDGES_PER_STRATEGY + 1)[
        1:-1
    ]
    return np.sort(
        np.concatenate([quantiles, uniform_edges, [np.inf]]).astype(np.float32)
    )


def _histograms(
    bins: np.ndarray, node: np.ndarray, width: int, *stats: np.ndarray
) -> np.ndarray:
    """Sum each per-row statistic by node, feature and bin."""
    num_bins = 2 * BIN_EDGES_PER_STRATEGY
    indices = (node * num_bins + column for column in bins)
    sums = [
        [np.bincount(index, stat, width * num_bins) for stat in stats]
        for index in indices
    ]
    return np.reshape(sums, (len(bins), len(stats), width, num_bins)).transpose(
        1, 2, 0, 3
    )


def _find_best_splits(
    gradients: np.ndarray, hessians: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left-child bin. The final bin means no split."""
    left_grad = gradients.cumsum(axis=2)
    left_hess = hessians.cumsum(axis=2)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + l2_penalty) + right_grad**2 / (
        right_hess + l2_penalty
    )
    gains = scores - scores[..., -1:]
    feature = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(len(gains)), feature]
    # Empty bins produce tied gains. Pick the middle one to maximise the margin on both sides.
    ties = (gains == gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bin = (2 * ties >= ties[:, -1:]).argmax(axis=1)
    return feature, np.where(gains.max(axis=1) > 1e-9, middle_bin, gains.shape[1] - 1)
