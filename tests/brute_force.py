"""Brute-force reference implementations of the distance and regression operators."""

import numpy as np


def squared_distances(points, others):
    return np.array(
        [((others - point) ** 2).sum(axis=1) for point in np.asarray(points, float)]
    )


def neighbor_order(points, others=None):
    """Return each point's neighbor indices sorted by distance, breaking ties by lowest index."""
    distances = squared_distances(points, points if others is None else others)
    if others is None:
        np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, axis=1, kind="stable")


def knn_predictions(points, train_points, labels, k):
    votes = np.asarray(labels)[neighbor_order(points, train_points)[:, :k]]
    return np.array([np.bincount(row).argmax() for row in votes])


def knn_fold_accuracies(points, labels, folds, k):
    """Return the mean training and validation accuracy across non-empty folds."""
    accuracies = []
    for is_train in (folds != fold for fold in np.unique(folds)):
        is_correct = (
            knn_predictions(points, points[is_train], labels[is_train], k) == labels
        )
        accuracies.append((is_correct[is_train].mean(), is_correct[~is_train].mean()))
    return np.mean(accuracies, axis=0)


def neighbor_agreement(embedding, labels):
    return np.mean(labels[neighbor_order(embedding)[:, 0]] == labels)


def silhouettes(points, labels):
    distances = np.sqrt(squared_distances(points, points))
    scores = []
    for row, label in zip(distances, labels, strict=True):
        num_same_cluster = np.count_nonzero(labels == label) - 1
        inter = [row[labels == other].mean() for other in set(labels) - {label}]
        intra = row[labels == label].sum() / max(num_same_cluster, 1)
        is_defined = num_same_cluster and inter and max(intra, min(inter))
        scores.append(
            (min(inter) - intra) / max(intra, min(inter)) if is_defined else 0
        )
    return np.array(scores)


def stress(points, coords):
    target = np.sqrt(squared_distances(points, points))
    return ((target - np.sqrt(squared_distances(coords, coords))) ** 2).sum() / (
        target**2
    ).sum()


def principal_coordinates(points, components):
    centered = points - points.mean(axis=0)
    axes = np.linalg.svd(centered, full_matrices=False).Vh[:components]
    return (
        centered @ (axes * np.sign([[axis[np.abs(axis).argmax()]] for axis in axes])).T
    )


def reconstruction_error(points, embedding, k):
    """Return the mean squared reconstruction error per dimension using locally linear weights."""
    residuals = []
    for point, coords, knn in zip(
        points, embedding, neighbor_order(points)[:, :k], strict=True
    ):
        gram = (points[knn] - point) @ (points[knn] - point).T
        weights = np.linalg.solve(
            gram + (1e-3 * np.trace(gram) or 1) * np.eye(k), np.ones(k)
        )
        residuals.append(coords - weights @ embedding[knn] / weights.sum())
    return np.mean(np.square(residuals), axis=0)


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.mean(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def least_squares(features, response):
    """Return the minimum-norm coefficients, their standard errors, and the residuals."""
    design = with_intercept(features)
    response = np.asarray(response, float)
    inverse = np.linalg.pinv(design, rcond=1e-13)
    residuals = response - design @ inverse @ response
    variance = residuals @ residuals / (len(design) - np.linalg.matrix_rank(design))
    return inverse @ response, np.sqrt(variance * (inverse**2).sum(axis=1)), residuals


def r_squared(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)
