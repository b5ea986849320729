"""Nodes of multiple trees, stored as parallel arrays for vectorized traversal.

``bins`` matrices are read one feature at a time, so column-major order performs best.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import DTypeLike

# A full-column comparison costs as much as routing this fraction of its rows individually,
# plus a fixed overhead measured in rows.
COLUMN_COST_SHARE = 1 / 32
COLUMN_COST_ROWS = 512
MIN_COLUMN_ROWS = 8 * COLUMN_COST_ROWS


class Nodes(NamedTuple):
    """Node arrays. Node ``t`` is the root of tree ``t``, and a right child is at ``left + 1``.

    Rows whose ``feature`` bin is at most ``cut`` go left. ``stats`` has one row per node: the
    weight of each class or, for regression, the total weight and the weighted label sum.
    """

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    stats: np.ndarray

    @property
    def size(self) -> int:
        """The number of nodes."""
        return len(self.left)

    @property
    def nbytes(self) -> int:
        """The total size of the node arrays in bytes."""
        return sum(array.nbytes for array in self)

    @property
    def is_split(self) -> np.ndarray:
        """A boolean mask of the internal nodes."""
        return self.cut != leaf_threshold(self.cut.dtype)


def leaf_threshold(threshold_dtype: DTypeLike) -> float:
    """Return the sentinel threshold that marks a leaf.

    No bin or raw value exceeds it, so rows follow ``left``, which points to the leaf itself.
    """
    return 255 if threshold_dtype == np.uint8 else np.inf


def cast_thresholds(thresholds: np.ndarray, value_dtype: DTypeLike) -> np.ndarray:
    """Round thresholds down to float32 so narrow values compare the same without upcasting."""
    if thresholds.dtype != np.float64 or not np.can_cast(value_dtype, np.float32):
        return thresholds
    with np.errstate(over="ignore"):
        downcast = thresholds.astype(np.float32)
        return np.where(
            downcast > thresholds, np.nextafter(downcast, np.float32(-np.inf)), downcast
        )


def new_leaves(
    tree: np.ndarray,
    depth: np.ndarray,
    stats: np.ndarray,
    threshold_dtype: DTypeLike,
    first_id: int = 0,
) -> Nodes:
    """Create leaves with consecutive IDs starting at ``first_id``."""
    n_leaves = len(tree)
    return Nodes(
        tree.astype(np.int32),
        depth.astype(np.int16),
        np.zeros(n_leaves, np.int32),
        np.full(n_leaves, leaf_threshold(threshold_dtype), threshold_dtype),
        np.arange(first_id, first_id + n_leaves, dtype=np.int32),
        stats,
    )


def new_roots(n_trees: int, n_stats: int, threshold_dtype: DTypeLike) -> Nodes:
    """Create one root per tree, with statistics initialized to zero."""
    return new_leaves(
        np.arange(n_trees),
        np.zeros(n_trees),
        np.zeros((n_trees, n_stats)),
        threshold_dtype,
    )


def concatenate(parts: Sequence[Nodes]) -> Nodes:
    """Concatenate node arrays. Child pointers must already refer to the final node IDs."""
    return Nodes(*map(np.concatenate, zip(*parts, strict=True)))


def attach_subtrees(
    top_nodes: Nodes, subtrees: Sequence[tuple[np.ndarray, Sequence[np.ndarray]]]
) -> Nodes:
    """Replace leaves of ``top_nodes`` with subtrees, given as (leaf IDs, node arrays) pairs."""
    parts, offset = [top_nodes], top_nodes.size
    for _, arrays in subtrees:
        subtree = Nodes(*arrays)
        parts.append(subtree._replace(left=subtree.left + offset))
        offset += subtree.size
    merged = concatenate(parts)
    for (leaf_ids, _), subtree in zip(subtrees, parts[1:], strict=True):
        for target, source in zip(merged, subtree, strict=True):
            target[leaf_ids] = source[: len(leaf_ids)]
    return merged


def prune_to_paths(nodes: Nodes, ids: np.ndarray) -> Nodes:
    """Keep only the splits on the paths to ``ids``, so traversal stops early for other rows."""
    all_ids = np.arange(nodes.size, dtype=np.int32)
    internal_ids = np.flatnonzero((nodes.left != all_ids) & (nodes.left < nodes.size))
    parent = np.full(nodes.size, -1)
    on_path = np.zeros(nodes.size, bool)
    parent[nodes.left[internal_ids]] = parent[nodes.left[internal_ids] + 1] = (
        internal_ids
    )
    while len(ids):
        ids = np.setdiff1d(parent[ids], -1)
        on_path[ids] = True
    thresholds = np.where(on_path, nodes.cut, leaf_threshold(nodes.cut.dtype))
    return Nodes(
        None,
        None,
        nodes.feature,
        thresholds,
        np.where(on_path, nodes.left, all_ids),
        None,
    )


def descend(
    nodes: Nodes,
    bins: np.ndarray,
    rows: np.ndarray,
    start_ids: np.ndarray | int,
    max_levels: int,
) -> np.ndarray:
    """Return the node each row reaches after at most ``max_levels`` steps from ``start_ids``."""
    node_ids = np.empty(len(rows), np.intp)
    node_ids[:] = start_ids
    flat_bins = bins.ravel(order="F")
    n_rows = np.intp(len(bins))
    current_ids = node_ids
    active = np.arange(len(rows))
    for _ in range(max_levels):
        thresholds = nodes.cut.take(current_ids)
        internal = thresholds != leaf_threshold(thresholds.dtype)
        if 2 * np.count_nonzero(internal) <= len(current_ids):
            node_ids[active] = current_ids
            internal = np.flatnonzero(internal)
            if not len(internal):
                return node_ids
            current_ids = current_ids[internal]
            active = active[internal]
            rows = rows[internal]
            thresholds = thresholds[internal]
        goes_right = (
            flat_bins.take(rows + nodes.feature.take(current_ids) * n_rows) > thresholds
        )
        current_ids = np.add(nodes.left.take(current_ids), goes_right, dtype=np.intp)
    node_ids[active] = current_ids
    return node_ids


def find_leaves(
    nodes: Nodes, bins: np.ndarray, rows: np.ndarray, root: int
) -> np.ndarray:
    """Return the leaf ID of each row in ``rows``, traversing from ``root``.

    Nodes with many rows use a full-column comparison; the rest fall back to :func:`descend`.
    """
    if len(rows) < MIN_COLUMN_ROWS:
        return descend(nodes, bins, rows, root, nodes.size)
    row_mask = np.zeros(len(bins), bool)
    row_mask[rows] = True
    frontier = [root]
    row_slots = np.zeros(len(bins), np.uint8)
    stack = [(0, row_mask, len(rows))]
    all_at_leaves = True
    while stack:
        slot, row_mask, n_rows = stack.pop()
        node = frontier[slot]
        left = int(nodes.left[node])
        if left == node or not n_rows:
            continue
        if (
            n_rows < COLUMN_COST_SHARE * len(bins) + COLUMN_COST_ROWS
            or len(frontier) > 255
        ):
            all_at_leaves = False
            continue
        goes_right = bins[:, nodes.feature[node]] > cast_thresholds(
            nodes.cut[node], bins.dtype
        )
        goes_right &= row_mask
        row_slots += goes_right.view(np.uint8) * np.uint8(len(frontier) - slot)
        n_right = np.count_nonzero(goes_right)
        stack += [
            (slot, row_mask ^ goes_right, n_rows - n_right),
            (len(frontier), goes_right, n_right),
        ]
        frontier[slot] = left
        frontier.append(left + 1)
    frontier = np.array(frontier)
    row_slots = row_slots.take(rows).astype(np.intp)
    node_ids = frontier.take(row_slots)
    if not all_at_leaves:
        remaining = np.flatnonzero((nodes.left[frontier] != frontier).take(row_slots))
        node_ids[remaining] = descend(
            nodes, bins, rows.take(remaining), node_ids.take(remaining), nodes.size
        )
    return node_ids
