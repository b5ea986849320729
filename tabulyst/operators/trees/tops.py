"""Level-wise or best-first growth of the top tree levels from Spark-aggregated histograms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import (
    Nodes,
    find_leaves,
    leaf_threshold,
    new_roots,
    prune_to_paths,
)
from tabulyst.operators.trees.splitting import (
    ROUNDING_TOLERANCE,
    Sample,
    count_cells,
    extremes,
    split_gains,
    split_nodes,
    filter_splittable_nodes,
    total_weight,
)
from tabulyst.operators.trees.training_set import Block, TrainingSet
from tabulyst.support.small import TooLargeError

# Returns a block's training sample for the given tree index.
Sampler = Callable[[Block, int], Sample]

MAX_HISTOGRAM_BYTES = 32 << 20
MAX_TOP_BYTES = 512 << 20
# With fewer levels remaining, a few extra passes are cheaper than shuffling the node's rows.
MIN_BRANCH_LEVELS = 3
# Relative tolerance for treating a cell as empty after histogram subtraction.
CANCELLATION_TOLERANCE = 1e-11


def grow_top_levels(
    data: TrainingSet,
    trees: int,
    learner: Learner,
    sampler: Sampler,
    rng: np.random.Generator,
    max_subtree_rows: int = 0,
) -> tuple[Nodes, np.ndarray]:
    """Grow ``trees`` trees together. Return the nodes and the unfinished node IDs, sorted by tree.

    Growth stops at non-root nodes with at most ``max_subtree_rows`` rows. If ``max_leaves`` is
    set, the trees are grown to completion.
    """
    classes = 0 if learner.criterion == "variance" else data.task.classes
    nodes = new_roots(
        trees, classes or 2, np.float64 if data.edges is None else np.uint8
    )
    scanner = _SparkScanner(data, sampler, learner.criterion, classes)

    def split_frontier(nodes: Nodes, ids: np.ndarray) -> Nodes:
        scanner.nodes = nodes
        nodes = split_nodes(
            nodes, _sort_by_tree(nodes, ids), data.width, learner, scanner, rng
        )
        if nodes.nbytes > MAX_TOP_BYTES:
            raise TooLargeError(
                "the tops of the trees outgrow a broadcast; lower max_depth"
            )
        return nodes

    frontier = np.arange(trees if data.rows else 0)
    unfinished = [np.arange(0)]
    if learner.max_leaves:
        return _grow_best_first(nodes, frontier, learner, split_frontier), np.arange(0)
    while len(frontier):
        first_child = nodes.size
        nodes = split_frontier(nodes, frontier)
        children = filter_splittable_nodes(
            nodes, np.arange(first_child, nodes.size), learner
        )
        is_deferred = (
            total_weight(nodes.stats[children].T, learner.criterion) <= max_subtree_rows
        )
        is_deferred &= nodes.depth[children] + MIN_BRANCH_LEVELS <= learner.max_depth
        frontier = children[~is_deferred]
        unfinished.append(children[is_deferred])
    return nodes, _sort_by_tree(nodes, np.concatenate(unfinished))


def _grow_best_first(
    nodes: Nodes,
    leaves: np.ndarray,
    learner: Learner,
    split_fn: Callable[[Nodes, np.ndarray], Nodes],
) -> Nodes:
    """Split new leaves tentatively, accepting each tree's highest-gain candidate on every pass."""
    candidates = np.arange(0)
    for _ in range(learner.max_leaves - 1):
        nodes = split_fn(nodes, leaves)
        candidates = np.append(candidates, leaves[nodes.left[leaves] != leaves])
        gains = split_gains(nodes, candidates, learner.criterion)
        has_gain = gains > ROUNDING_TOLERANCE * total_weight(
            nodes.stats[candidates].T, learner.criterion
        )
        ranked = candidates[has_gain][
            np.lexsort([candidates[has_gain], -gains[has_gain]])
        ]
        if not len(ranked):
            break
        accepted = ranked[np.unique(nodes.tree[ranked], return_index=True)[1]]
        candidates = np.setdiff1d(candidates, accepted)
        leaves = filter_splittable_nodes(
            nodes, (nodes.left[accepted, None] + np.arange(2)).ravel(), learner
        )
    nodes.left[candidates], nodes.cut[candidates] = candidates, leaf_threshold(
        nodes.cut.dtype
    )
    return nodes


class _SparkScanner:
    """Aggregates the rows of frontier nodes, in passes of ``MAX_HISTOGRAM_BYTES`` of cells each."""

    nodes: Nodes

    def __init__(
        self, data: TrainingSet, sampler: Sampler, criterion: str, classes: int
    ) -> None:
        self.data = data
        self.sampler = sampler
        self.criterion = criterion
        self.classes = classes
        self.bin_bits = data.bin_bits
        self.parents = np.arange(0)
        self.parent_stats = np.zeros((classes or 2, 0, 1))

    def runs(
        self, ids: np.ndarray, n_candidates: int
    ) -> Iterator[tuple[slice, _SparkScanner]]:
        yield slice(None), self

    def extremes(self, ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        batches = self._passes(ids, features)
        return np.hstack(
            [
                self._scan(ids[batch], extremes, np.maximum, features[batch])
                for batch in batches
            ]
        )

    def histogram(
        self, ids: np.ndarray, features: np.ndarray, *thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        batches = list(self._passes(ids, features))
        cells = []
        stats = []
        can_subtract = (
            len(batches) == 1
            and features.shape[1] == self.data.width
            and not thresholds
        )
        for batch in batches:
            node_arrays = (values[batch] for values in (features, *thresholds))
            dense = (self._count_by_siblings if can_subtract else self._count)(
                ids[batch], *node_arrays
            )
            nonempty = np.flatnonzero(dense.any(axis=0))
            cells.append(nonempty + (batch.start * features.shape[1] << self.bin_bits))
            stats.append(dense[:, nonempty])
        return np.concatenate(cells), np.hstack(stats)

    def _count_by_siblings(self, ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Scan the lower-weight sibling; derive the other's histogram as parent minus sibling."""
        index_by_id = np.full(self.nodes.size + 1, -1)
        index_by_id[ids] = np.arange(len(ids))
        left = self.nodes.left[self.parents]
        siblings = index_by_id[left[:, None] + np.arange(2)]
        both_in_frontier = (left != self.parents) & (siblings >= 0).all(axis=1)
        siblings = siblings[both_in_frontier]
        parent_stats = self.parent_stats[:, both_in_frontier]
        weights = total_weight(self.nodes.stats[ids].T, self.criterion)
        smaller, larger = np.take_along_axis(
            siblings, weights[siblings].argsort(axis=1), axis=1
        ).T

        scan_idx = np.setdiff1d(np.arange(len(ids)), larger)
        dense = np.zeros(
            (len(parent_stats), len(ids), features.shape[1] << self.bin_bits)
        )
        scanned_stats = self._count(ids[scan_idx], features[scan_idx])
        dense[:, scan_idx] = scanned_stats.reshape(len(dense), len(scan_idx), -1)
        derived_stats = parent_stats - dense[:, smaller]
        weight_rows = slice(None) if self.classes else slice(1)
        dense[:, larger] = derived_stats * (
            derived_stats[weight_rows]
            > CANCELLATION_TOLERANCE * parent_stats[weight_rows]
        )
        self.parents, self.parent_stats = ids, dense
        return dense.reshape(len(dense), -1)

    def _count(self, ids: np.ndarray, *node_arrays: np.ndarray) -> np.ndarray:
        return self._scan(
            ids, partial(count_cells, self.bin_bits, self.classes), np.add, *node_arrays
        )

    def _passes(self, ids: np.ndarray, features: np.ndarray) -> Iterator[slice]:
        batch_size = max(1, MAX_HISTOGRAM_BYTES // self._node_bytes(features))
        return (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        )

    def _node_bytes(self, features: np.ndarray) -> int:
        return 8 * self.nodes.stats.shape[1] * features.shape[1] << self.bin_bits

    def _scan(
        self,
        ids: np.ndarray,
        aggregate_fn: Callable,
        merge_fn: Callable,
        *node_arrays: np.ndarray,
    ) -> np.ndarray:
        """Aggregate the nodes' rows, tree by tree. Each of ``node_arrays`` has one row per node."""
        trees, starts, counts = np.unique(
            self.nodes.tree[ids], return_index=True, return_counts=True
        )
        pruned_nodes = prune_to_paths(self.nodes, ids)
        sampler = self.sampler

        def scan_block(block: Block) -> np.ndarray:
            index_by_id = np.full(pruned_nodes.size, -1)
            index_by_id[ids] = np.arange(len(ids)) - starts.repeat(counts)
            parts = []
            for tree, start, n_nodes in zip(
                trees.tolist(), starts, counts, strict=True
            ):
                sample = sampler(block, tree)
                node_idx = index_by_id.take(
                    find_leaves(pruned_nodes, block["bins"], sample.rows, tree)
                )
                active_rows = np.flatnonzero(node_idx >= 0)
                tree_arrays = (
                    values[start : start + n_nodes] for values in node_arrays
                )
                parts.append(
                    aggregate_fn(
                        block["bins"],
                        sample.take(active_rows),
                        node_idx[active_rows],
                        *tree_arrays,
                    )
                )
            return np.hstack(parts)

        summary_bytes = len(ids) * self._node_bytes(node_arrays[0])
        return self.data.blocks.aggregate(
            scan_block, merge_fn, summary_bytes=summary_bytes
        )


def _sort_by_tree(nodes: Nodes, ids: np.ndarray) -> np.ndarray:
    return ids[np.argsort(nodes.tree[ids], kind="stable")]
