"""Split selection from histograms, aggregated either across Spark tasks or within a single task.

A histogram cell is one (node, candidate feature, bin) combination. Statistics arrays have one row
per class or, for the 'variance' criterion, two rows: total weight and weighted label sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np

from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import (
    Nodes,
    cast_thresholds,
    concatenate,
    new_leaves,
)

ROUNDING_TOLERANCE = 1e-12
HISTOGRAM_BATCH_SIZE = 1 << 17


class Sample(NamedTuple):
    """A tree's training row indices, labels and weights. ``weight`` is ``None`` if all are 1."""

    rows: np.ndarray
    label: np.ndarray
    weight: np.ndarray | None

    def take(self, indices: np.ndarray) -> Sample:
        """Return the subset of the sample at ``indices``."""
        return Sample(
            *(None if array is None else array.take(indices) for array in self)
        )


class Scanner(Protocol):
    """Aggregates the rows of nodes ``ids``. ``features`` has one row of candidates per node."""

    bin_bits: int

    def runs(
        self, ids: np.ndarray, n_candidates: int
    ) -> Iterator[tuple[slice, Scanner]]:
        """Yield batches of nodes small enough to split at once, each with its scanner."""

    def extremes(self, ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the :func:`extremes` of every candidate feature."""

    def histogram(
        self, ids: np.ndarray, features: np.ndarray, *thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the non-empty cells, and their statistics."""


def histogram_cell_indices(
    bins: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    bin_bits: int,
    features: np.ndarray,
    thresholds: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's histogram cell index for every candidate feature.

    ``place`` maps each row to its node's index in ``features``. If ``thresholds`` is given, each
    candidate feature has two cells, one for each side of its threshold.
    """
    n_candidates = features.shape[1]
    cells = (
        place * (n_candidates << bin_bits)
        + (np.arange(n_candidates) << bin_bits)[:, None]
    )
    cells += _candidate_feature_bins(
        bins, rows, place, slice(None), features, thresholds
    )
    return cells


def extremes(
    bins: np.ndarray, sample: Sample, place: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return ``(-min, max)`` per candidate feature, so both merge with an element-wise maximum."""
    order, sizes = argsort_groups(place, len(features))
    values = values_by_node(bins, sample.rows.take(order), sizes, features)
    nonempty = np.flatnonzero(sizes)
    starts = (sizes.cumsum() - sizes)[nonempty]
    bounds = np.full((2, *features.shape), -np.inf)
    bounds[0, nonempty] = -np.minimum.reduceat(values, starts, axis=1).T.astype(
        np.float64
    )
    bounds[1, nonempty] = np.maximum.reduceat(values, starts, axis=1).T
    return bounds.reshape(2, -1)


def argsort_groups(
    group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``group_ids`` (all below ``n_groups``) and the group sizes."""
    order = np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    return order, np.bincount(group_ids, minlength=n_groups)


def values_by_node(
    bins: np.ndarray, rows: np.ndarray, sizes: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Gather each candidate feature's values for ``rows``, which must be grouped by node."""
    flat_bins = bins.ravel(order="F")
    values = np.empty((features.shape[1], len(rows)), bins.dtype)
    for feature_values, column_offsets in zip(
        values, features.T * len(bins), strict=True
    ):
        positions = column_offsets.repeat(sizes)
        positions += rows
        flat_bins.take(positions, out=feature_values, mode="clip")
    return values


def between(low: np.ndarray, high: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Interpolate a threshold at ``fraction`` of each range; use ``low`` if it reaches ``high``."""
    thresholds = np.maximum(fraction * high + (1 - fraction) * low, low)
    return np.where(thresholds < high, thresholds, low)


def build_histogram(
    cells: np.ndarray, sample: Sample, n_cells: int, classes: int
) -> np.ndarray:
    """Aggregate statistics into ``n_cells`` cells, given each row's cell indices."""

    def weighted_bincount(
        indices: np.ndarray, weights: np.ndarray | None, length: int
    ) -> np.ndarray:
        tiled_weights = None if weights is None else np.tile(weights, len(cells))
        return np.bincount(indices.ravel(), tiled_weights, length)

    if classes:
        class_cells = cells + sample.label.astype(np.intp) * n_cells
        return weighted_bincount(class_cells, sample.weight, classes * n_cells).reshape(
            classes, n_cells
        )
    weighted_labels = (
        sample.label if sample.weight is None else sample.label * sample.weight
    )
    return np.stack(
        [
            weighted_bincount(cells, sample.weight, n_cells),
            weighted_bincount(cells, weighted_labels, n_cells),
        ]
    )


def count_cells(
    bin_bits: int,
    classes: int,
    bins: np.ndarray,
    sample: Sample,
    place: np.ndarray,
    features: np.ndarray,
    *thresholds: np.ndarray,
) -> np.ndarray:
    """Compute the dense histogram, batching rows so memory use does not grow with row count."""
    if len(place) * features.shape[1] <= HISTOGRAM_BATCH_SIZE:
        cells = histogram_cell_indices(
            bins, sample.rows, place, bin_bits, features, *thresholds
        )
        return build_histogram(cells, sample, features.size << bin_bits, classes)
    cells_per_feature = len(features) << bin_bits
    n_stats = classes or 2
    histogram = np.zeros((n_stats, *features.shape, 1 << bin_bits))
    batch_size = max(HISTOGRAM_BATCH_SIZE, cells_per_feature * n_stats)
    for start in range(0, len(place), batch_size):
        batch = slice(start, start + batch_size)
        rows, label, weight = (
            None if array is None else array[batch] for array in sample
        )
        cell_offsets = place[batch] << bin_bits
        if classes:
            cell_offsets += label.astype(np.intp) * cells_per_feature
            targets = [(histogram, weight)]
        else:
            targets = [
                (histogram[:1], weight),
                (histogram[1:], label * (1 if weight is None else weight)),
            ]
        for slot in range(features.shape[1]):
            cells = cell_offsets + _candidate_feature_bins(
                bins, rows, place[batch], slot, features, *thresholds
            )
            for target, increments in targets:
                counts = np.bincount(cells, increments, len(target) * cells_per_feature)
                target[:, :, slot] += counts.reshape(len(target), len(features), -1)
    return histogram.reshape(n_stats, -1)


def total_weight(stats: np.ndarray, criterion: str) -> np.ndarray:
    """Return the total sample weight for each column of ``stats``."""
    return stats[0] if criterion == "variance" else stats.sum(axis=0)


def purity(stats: np.ndarray, criterion: str) -> np.ndarray:
    """Return the negative weighted impurity, up to a term that is independent of the split."""
    weight = np.maximum(total_weight(stats, criterion), ROUNDING_TOLERANCE)
    if criterion == "variance":
        return stats[1] ** 2 / weight
    if criterion == "gini":
        return np.einsum("ij,ij->j", stats, stats) / weight
    return np.einsum(
        "ij,ij->j", stats, np.log2(np.maximum(stats / weight, ROUNDING_TOLERANCE))
    )


def split_gains(nodes: Nodes, ids: np.ndarray, criterion: str) -> np.ndarray:
    """Return the weighted impurity decrease of each node's split."""
    left_purity, right_purity, parent_purity = (
        purity(nodes.stats[node_ids].T, criterion)
        for node_ids in (nodes.left[ids], nodes.left[ids] + 1, ids)
    )
    return left_purity + right_purity - parent_purity


def filter_splittable_nodes(
    nodes: Nodes, ids: np.ndarray, learner: Learner
) -> np.ndarray:
    """Return the ``ids`` that meet the depth, weight and impurity requirements for a split."""
    stats = nodes.stats[ids].T
    weight = total_weight(stats, learner.criterion)
    is_splittable = (nodes.depth[ids] < learner.max_depth) & (
        weight >= 2 * learner.min_leaf
    )
    if learner.criterion != "variance":
        is_splittable &= stats.max(axis=0) < weight * (1 - ROUNDING_TOLERANCE)
    return ids[is_splittable]


def split_nodes(
    nodes: Nodes,
    ids: np.ndarray,
    n_features: int,
    learner: Learner,
    scanner: Scanner,
    rng: np.random.Generator,
) -> Nodes:
    """Split each node in ``ids`` that has a valid split, and append the children.

    If a node's sampled features give no valid split, fall back to the first other one that does.
    """
    n_candidates = learner.features_per_split(n_features)
    feature_order = np.tile(np.arange(n_features), (len(ids), 1))
    if n_candidates < n_features:
        rng.permuted(feature_order, axis=1, out=feature_order)
    parts, n_nodes = [nodes], nodes.size
    for candidates, first_valid in (
        (feature_order[:, :n_candidates], False),
        (feature_order[:, n_candidates:], True),
    ):
        unsplit = np.flatnonzero(nodes.left[ids] == ids)
        if not candidates.size or not len(unsplit):
            continue
        for batch, batch_scanner in scanner.runs(ids[unsplit], candidates.shape[1]):
            batch_ids = ids[unsplit[batch]]
            features = candidates[unsplit[batch]]
            thresholds = []
            if learner.random_thresholds:
                thresholds.append(
                    _draw_thresholds(batch_scanner, batch_ids, features, rng)
                )
            histogram = batch_scanner.histogram(batch_ids, features, *thresholds)
            splits = _CandidateSplits(
                *histogram,
                features.shape[1],
                batch_scanner.bin_bits,
                learner,
                *thresholds,
            )
            nodes.stats[batch_ids[splits.filled_nodes]] = splits.node_totals.T
            parts.append(
                _create_children(
                    nodes,
                    batch_ids,
                    features,
                    splits,
                    splits.best(first_valid),
                    n_nodes,
                )
            )
            n_nodes += parts[-1].size
    return concatenate(parts)


class _CandidateSplits:
    """Candidate splits from a histogram, each with its ``slot`` and left and right statistics.

    A slot is one (node, candidate feature) pair, and a segment is the non-empty cells of a slot.
    """

    def __init__(
        self,
        cells: np.ndarray,
        stats: np.ndarray,
        n_candidates: int,
        bin_bits: int,
        learner: Learner,
        thresholds: np.ndarray | None = None,
    ) -> None:
        slots = cells >> bin_bits
        starts = _run_starts(slots)
        ends = np.append(starts, len(cells))[1:]
        prefix_sums = np.zeros((len(stats), len(cells) + 1))
        np.cumsum(stats, axis=1, out=prefix_sums[:, 1:])
        self.filled_nodes = slots[starts[::n_candidates]] // n_candidates
        self.node_totals = (
            prefix_sums[:, ends[::n_candidates]]
            - prefix_sums[:, starts[::n_candidates]]
        )

        # For each split, find its segment and the index of the first cell to its right.
        segments = np.arange(len(starts)).repeat(ends - starts - 1)
        right_starts = np.arange(1, len(segments) + 1) + segments
        boundaries = starts[segments], right_starts, ends[segments]
        start_sums, split_sums, end_sums = (
            prefix_sums.take(boundary, axis=1, mode="clip") for boundary in boundaries
        )
        self.left = split_sums - start_sums
        self.right = end_sums - split_sums
        self.slot = slots[right_starts]
        self.tried = n_candidates
        self.learner = learner
        midpoints = (cells[right_starts - 1] + cells[right_starts] - 1) >> 1 & (
            1 << bin_bits
        ) - 1
        self.cut = midpoints if thresholds is None else thresholds.take(self.slot)

    def best(self, first_valid: bool) -> np.ndarray:
        """Return the index of each node's best valid split.

        With ``first_valid``, consider only the node's first feature that has a valid split.
        """
        criterion = self.learner.criterion
        scores = purity(self.left, criterion) + purity(self.right, criterion)
        min_child_weight = np.minimum(
            total_weight(self.left, criterion), total_weight(self.right, criterion)
        )
        valid = min_child_weight >= self.learner.min_leaf
        if criterion == "variance":
            valid &= scores > purity(self.left + self.right, criterion) * (
                1 + ROUNDING_TOLERANCE
            )

        node_idx = self.slot // self.tried
        selected = np.flatnonzero(valid)
        if first_valid:
            selected = selected[_is_group_max(-self.slot[selected], node_idx[selected])]
        selected = selected[_is_group_max(scores[selected], node_idx[selected])]
        return selected[_run_starts(node_idx[selected])]


def _create_children(
    nodes: Nodes,
    ids: np.ndarray,
    features: np.ndarray,
    splits: _CandidateSplits,
    selected: np.ndarray,
    first_id: int,
) -> Nodes:
    """Write the selected splits to ``nodes`` and return children numbered from ``first_id``."""
    place, candidate_idx = np.divmod(splits.slot[selected], splits.tried)
    parents = ids[place]
    nodes.feature[parents] = features[place, candidate_idx]
    nodes.cut[parents] = splits.cut[selected]
    nodes.left[parents] = first_id + 2 * np.arange(len(parents))
    sibling_stats = np.stack(
        [splits.left[:, selected].T, splits.right[:, selected].T], axis=1
    )
    parent_by_child = parents.repeat(2)
    stats = sibling_stats.reshape(-1, len(splits.left))
    tree = nodes.tree[parent_by_child]
    depth = nodes.depth[parent_by_child] + 1
    return new_leaves(tree, depth, stats, nodes.cut.dtype, first_id)


def _candidate_feature_bins(
    bins: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    slots: int | slice,
    features: np.ndarray,
    thresholds: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's bin for the candidates in ``slots``, or whether it exceeds the threshold."""
    if features.shape[1] == bins.shape[1]:
        values = bins.T[slots].take(rows, axis=-1)
    else:
        positions = (features.T[slots] * len(bins)).take(place, axis=-1)
        positions += rows
        values = bins.T.take(positions)
    if thresholds is None:
        return values
    return values > cast_thresholds(thresholds.T[slots], bins.dtype).take(
        place, axis=-1
    )


def _draw_thresholds(
    scanner: Scanner, ids: np.ndarray, features: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a threshold uniformly from each candidate feature's range within its node."""
    bounds = scanner.extremes(ids, features).reshape(2, *features.shape)
    negated_low, high = np.where(np.isfinite(bounds), bounds, 0)
    return between(-negated_low, high, rng.random(features.shape))


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _is_group_max(values: np.ndarray, sorted_groups: np.ndarray) -> np.ndarray:
    """Flag each group's maxima, within a tolerance so Spark's summation order has no effect."""
    group_max = np.full(sorted_groups[-1] + 1 if len(values) else 0, -np.inf)
    np.maximum.at(group_max, sorted_groups, values.astype(np.float64, copy=False))
    return values >= (group_max - ROUNDING_TOLERANCE * np.abs(group_max))[sorted_groups]
