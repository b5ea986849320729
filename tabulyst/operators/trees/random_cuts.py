"""Subtree training for extra trees, on rows grouped by node and class.

With this layout, per-node feature ranges and the class counts on each side of a threshold are
segmented reductions, so each level reads every candidate value once and needs no histogram. The
random draws, and therefore the trees, match those of :func:`.splitting.split_nodes`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import (
    Nodes,
    cast_thresholds,
    concatenate,
    new_leaves,
)
from tabulyst.operators.trees.splitting import (
    ROUNDING_TOLERANCE,
    Sample,
    between,
    argsort_groups,
    purity,
    filter_splittable_nodes,
    values_by_node,
)


class _NodeRows(NamedTuple):
    """Row indices grouped by node, with per-node class ``counts`` and row totals (``sizes``)."""

    positions: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


class _SelectedSplits(NamedTuple):
    """The split selected for each node, if one was ``found``, and its ``right`` class counts.

    ``late`` marks nodes with no valid split on their initial candidate features. Their children
    are numbered last.
    """

    found: np.ndarray
    late: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    right: np.ndarray


def grow_random_trees(
    level: Nodes,
    learner: Learner,
    bins: np.ndarray,
    sample: Sample,
    root_ids: np.ndarray,
    rng: np.random.Generator,
) -> Nodes:
    """Fully grow the roots in ``level`` on unweighted rows; ``root_ids`` gives each row's root."""
    n_classes = level.stats.shape[1]
    order, counts = argsort_groups(
        root_ids * n_classes + sample.label.astype(np.intp), level.size * n_classes
    )
    counts = counts.reshape(-1, n_classes)
    rows = _NodeRows(sample.rows.take(order), counts, counts.sum(axis=1))
    ids = np.arange(level.size)
    levels = [level]
    n_nodes = level.size
    while len(ids):
        splits, goes_right = _choose_splits(
            bins, rows, _ranks(ids, level.size), learner, rng
        )
        split_idx = np.flatnonzero(splits.found)
        parents = ids[split_idx]
        left = 2 * _ranks(parents + level.size * splits.late[split_idx], 2 * level.size)
        level.feature[parents], level.cut[parents] = (
            splits.feature[split_idx],
            splits.cut[split_idx],
        )
        level.left[parents] = n_nodes + left

        counts = np.empty((2 * len(split_idx), n_classes), np.intp)
        counts[left + 1] = right_counts = splits.right.take(split_idx, axis=0)
        counts[left] = rows.counts.take(split_idx, axis=0) - right_counts
        parent_by_child = np.empty(len(counts), np.intp)
        parent_by_child[left] = parent_by_child[left + 1] = parents
        tree = level.tree[parent_by_child]
        depth = level.depth[parent_by_child] + 1
        level = new_leaves(
            tree, depth, counts.astype(np.float64), level.cut.dtype, n_nodes
        )
        levels.append(level)
        n_nodes += level.size

        # Place all left children before all right children to keep rows grouped without a sort.
        is_splittable = np.zeros(level.size, bool)
        keep_child = np.zeros((2, len(ids)), bool)
        is_splittable[
            filter_splittable_nodes(level, np.arange(level.size), learner)
        ] = True
        children = np.stack([left, left + 1])
        keep_child[:, split_idx] = is_splittable[children]
        row_masks = keep_child.repeat(rows.sizes, axis=1) & np.stack(
            [~goes_right, goes_right]
        )
        ids = children[is_splittable[children]]
        positions = np.concatenate(
            [rows.positions.compress(mask) for mask in row_masks]
        )
        counts = counts.take(ids, axis=0)
        rows = _NodeRows(positions, counts, np.einsum("ij->i", counts))
    return concatenate(levels)


def _choose_splits(
    bins: np.ndarray,
    rows: _NodeRows,
    draw_ranks: np.ndarray,
    learner: Learner,
    rng: np.random.Generator,
) -> tuple[_SelectedSplits, np.ndarray]:
    """Return each node's split and a mask of the rows that go right.

    ``draw_ranks`` gives each node's position in the sequence of random draws.
    """
    n_features = bins.shape[1]
    n_candidates = learner.features_per_split(n_features)
    feature_order = np.tile(np.arange(n_features), (len(draw_ranks), 1))
    if n_candidates < n_features:
        rng.permuted(feature_order, axis=1, out=feature_order)
    fractions = rng.random((len(draw_ranks), n_candidates)).take(draw_ranks, axis=0)
    splits, goes_right = _evaluate_random_splits(
        bins,
        rows,
        feature_order[draw_ranks, :n_candidates],
        fractions,
        learner,
        first_valid=False,
    )
    unsplit = np.flatnonzero(~splits.found)
    if n_candidates < n_features and len(unsplit):
        row_idx = np.flatnonzero((~splits.found).repeat(rows.sizes))
        draw_ranks = draw_ranks[unsplit]
        unsplit_rows = _NodeRows(
            rows.positions[row_idx], rows.counts[unsplit], rows.sizes[unsplit]
        )
        fractions = rng.random((len(draw_ranks), n_features - n_candidates))[
            _ranks(draw_ranks, len(feature_order))
        ]
        fallback_splits, fallback_goes_right = _evaluate_random_splits(
            bins,
            unsplit_rows,
            feature_order[draw_ranks, n_candidates:],
            fractions,
            learner,
            first_valid=True,
        )
        goes_right[row_idx] = fallback_goes_right
        for target, source in zip(splits, fallback_splits, strict=True):
            target[unsplit] = source
    return splits, goes_right


def _evaluate_random_splits(
    bins: np.ndarray,
    rows: _NodeRows,
    features: np.ndarray,
    fractions: np.ndarray,
    learner: Learner,
    first_valid: bool,
) -> tuple[_SelectedSplits, np.ndarray]:
    """Split features at ``fractions`` of their per-node ranges; pick the best or first valid."""
    n_nodes, n_candidates = features.shape
    values = values_by_node(bins, rows.positions, rows.sizes, features)
    starts = rows.sizes.cumsum() - rows.sizes
    low, high = (
        ufunc.reduceat(values, starts, axis=1) for ufunc in (np.minimum, np.maximum)
    )
    thresholds = between(low.astype(np.float64), high.astype(np.float64), fractions.T)
    goes_right = values > cast_thresholds(thresholds, bins.dtype).repeat(
        rows.sizes, axis=1
    )

    group_sizes = rows.counts.ravel()
    nonempty = slice(None) if group_sizes.all() else np.flatnonzero(group_sizes)
    right_counts = np.zeros((n_candidates, len(group_sizes)))
    right_counts[:, nonempty] = np.add.reduceat(
        goes_right, (group_sizes.cumsum() - group_sizes)[nonempty], 1, np.int32
    )
    right_counts = np.ascontiguousarray(
        right_counts.reshape(n_candidates, n_nodes, -1).transpose(2, 0, 1)
    )
    child_counts = [
        counts.reshape(len(counts), -1)
        for counts in (rows.counts.T[:, None] - right_counts, right_counts)
    ]
    min_child_size = np.minimum(*(counts.sum(axis=0) for counts in child_counts))
    valid = (min_child_size >= learner.min_leaf).reshape(n_candidates, n_nodes)
    if not first_valid:
        scores = np.add(
            *(purity(counts, learner.criterion) for counts in child_counts)
        ).reshape(n_candidates, n_nodes)
        best_scores = np.where(valid, scores, -np.inf).max(axis=0)
        valid &= scores >= best_scores - ROUNDING_TOLERANCE * np.abs(best_scores)

    slots = np.arange(n_candidates, dtype=np.min_scalar_type(n_candidates))
    best = valid.argmax(axis=0)
    node_idx = np.arange(n_nodes)
    goes_right &= slots[best].repeat(rows.sizes) == slots[:, None]
    selected = (
        features[node_idx, best],
        thresholds[best, node_idx],
        right_counts[:, best, node_idx].T,
    )
    return _SelectedSplits(
        valid.any(axis=0), np.full(n_nodes, first_valid), *selected
    ), goes_right.any(axis=0)


def _ranks(values: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return the zero-based ranks of distinct integers in ``[0, upper_bound)``."""
    present = np.zeros(upper_bound, np.intp)
    present[values] = 1
    return present.cumsum().take(values) - 1
