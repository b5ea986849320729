"""Grow the lower levels of each tree by shuffling rows to the subtrees they reach.

Consecutive subtrees are packed into bundles with a bounded row count, which caps task size
regardless of data skew: oversized nodes are split further before they become subtree roots. Each
row is shuffled to a bundle once, even if several of the bundle's trees need it. Bundles are
processed in waves, so disk usage is limited to one wave's rows instead of a table copy per tree.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tabulyst.operators.table import union_by_name
from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import Nodes, descend, find_leaves, new_leaves
from tabulyst.operators.trees.random_cuts import grow_random_trees
from tabulyst.operators.trees.splitting import (
    Sample,
    histogram_cell_indices,
    count_cells,
    extremes,
    argsort_groups,
    split_nodes,
    filter_splittable_nodes,
    build_histogram,
    total_weight,
)
from tabulyst.operators.trees.tops import Sampler
from tabulyst.operators.trees.training_set import (
    Block,
    TrainingSet,
    stack_rows,
    take_rows,
)
from tabulyst.support.batches import dump, load
from tabulyst.support.parallel import get_parallelism, group_round_robin
from tabulyst.support.storage import checkpoint_and_release
from tabulyst.support.vectors import downcast_lossless

PAYLOAD_SCHEMA = "bundle int, parcel binary"
# Bins use few distinct byte values, which zstd exploits and the shuffle codec does not.
PAYLOAD_CODEC = "zstd"
SUBTREE_SCHEMA = "bundle int, branches binary"
# Subtrees are batched up to about this many cells per level, for CPU cache efficiency.
MAX_CELLS_PER_BATCH = 1 << 18
# A level with more cells than this is processed in several chunks of nodes.
MAX_RUN_CELLS = 1 << 19
WAVE_BUNDLES_PER_CORE = 5


class SubtreeBundles(NamedTuple):
    """The top levels of a group of trees, with each leaf's bundle ID (-1 if none is needed)."""

    top: Nodes
    bundle_of: np.ndarray

    @property
    def total(self) -> int:
        """The number of bundles."""
        return int(self.bundle_of.max()) + 1

    def trees_in(self, bundle: int | None = None) -> list[int]:
        """Return the IDs of trees with a leaf in ``bundle``, or in any bundle if it is None."""
        mask = self.bundle_of >= 0 if bundle is None else self.bundle_of == bundle
        return np.unique(self.top.tree[mask]).tolist()

    def leaves(self, block: Block, rows: np.ndarray, tree: int) -> np.ndarray:
        """Return the leaf that each row reaches in the tree's top levels."""
        return find_leaves(self.top, block["bins"], rows, tree)

    def only(self, leaves: np.ndarray) -> SubtreeBundles:
        """Return a copy that keeps bundle assignments only for the given leaves."""
        bundle_of = np.full_like(self.bundle_of, -1)
        bundle_of[leaves] = self.bundle_of[leaves]
        return SubtreeBundles(self.top, bundle_of)

    def among(self, bundle_ids: range) -> SubtreeBundles:
        """Return a copy restricted to the given bundle IDs."""
        return self.only(np.flatnonzero(np.isin(self.bundle_of, bundle_ids)))

    def waves(self, spark: SparkSession) -> list[range]:
        """Split the bundle IDs into waves large enough to keep the cluster busy."""
        bundle_ids = range(max(self.total, 1))
        wave_size = WAVE_BUNDLES_PER_CORE * get_parallelism(spark)
        return [
            bundle_ids[start : start + wave_size] for start in bundle_ids[::wave_size]
        ]


class DistributedTreeGroup(NamedTuple):
    """Consecutive trees of a large model, with top levels in memory and subtrees in DataFrames.

    ``waves`` maps each range of bundle IDs to a DataFrame, so waves can be read independently.
    """

    first_tree: int
    bundles: SubtreeBundles
    waves: dict[range, DataFrame]

    @property
    def branches(self) -> DataFrame:
        """The serialized subtrees of all bundles."""
        return union_by_name(*self.waves.values())

    def stored_bytes(self) -> int:
        """Measure the total size of the trees in bytes."""
        subtree_bytes = self.branches.agg(F.sum(length("branches"))).first()[0]
        return self.bundles.top.nbytes + (subtree_bytes or 0)


def assign_bundles(
    top: Nodes, pending_leaves: np.ndarray, criterion: str, bundle_rows: int
) -> SubtreeBundles:
    """Assign leaves to bundles in tree order, starting a new bundle every ``bundle_rows`` rows."""
    row_counts = np.zeros(top.size)
    row_counts[pending_leaves] = total_weight(top.stats[pending_leaves].T, criterion)
    order = np.argsort(top.tree, kind="stable")
    bundle_of = np.empty(top.size, np.int32)
    raw_bundle_ids = (np.cumsum(row_counts[order]) - row_counts[order]) // bundle_rows
    bundle_of[order] = np.unique(raw_bundle_ids, return_inverse=True)[1]
    return SubtreeBundles(top, bundle_of)


def build_bundle_payloads(
    bundles: SubtreeBundles, block: Block, sampler: Sampler
) -> Iterator[pa.RecordBatch]:
    """Yield a shuffle payload for each bundle that needs rows from this block.

    A payload contains the rows' bins and labels, plus each tree's sample count for each row.
    """
    # Bundles follow tree order, so each bundle's samples are contiguous, as groupby requires.
    for bundle, group in groupby(
        _iter_bundle_samples(bundles, block, sampler), key=itemgetter(0)
    ):
        samples = {tree: sample for _, tree, sample in group}
        row_mask = np.zeros(len(block["bins"]), bool)
        for sample in samples.values():
            row_mask[sample.rows] = True
        rows, counts = np.flatnonzero(row_mask), {}
        for tree, sample in samples.items():
            sample_counts = np.zeros(len(row_mask), np.uint8)
            sample_counts[sample.rows] = 1 if sample.weight is None else sample.weight
            counts[tree] = sample_counts[rows]
        labels = downcast_lossless(block["label"][None, rows])[0]
        payload = serialize_payload((take_rows(block["bins"], rows), labels, counts))
        yield pa.record_batch(
            {"bundle": np.array([bundle], np.int32), "parcel": [payload]}
        )


def _iter_bundle_samples(
    bundles: SubtreeBundles, block: Block, sampler: Sampler
) -> Iterator[tuple[int, int, Sample]]:
    """Split each tree's sampled rows by bundle, yielding ``(bundle, tree, sample)``."""
    for tree in bundles.trees_in():
        sample = sampler(block, tree)
        bundle_ids = bundles.bundle_of[bundles.leaves(block, sample.rows, tree)]
        for bundle, indices in group_by_bundle(bundle_ids):
            yield bundle, tree, sample.take(indices)


def group_by_bundle(bundle_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-negative bundle ID with the indices where it occurs."""
    assigned_indices = np.flatnonzero(bundle_ids >= 0)
    if len(assigned_indices):
        bundle_ids = bundle_ids.take(assigned_indices)
        min_id = int(bundle_ids.min())
        order, sizes = argsort_groups(
            bundle_ids - min_id, int(bundle_ids.max()) - min_id + 1
        )
        groups = enumerate(
            np.split(assigned_indices.take(order), sizes.cumsum()[:-1]), min_id
        )
        yield from ((bundle, indices) for bundle, indices in groups if len(indices))


def serialize_payload(content: Any) -> bytes:
    """Serialize and compress arrays into a binary payload."""
    sink = pa.BufferOutputStream()
    with pa.output_stream(sink, PAYLOAD_CODEC) as stream:
        stream.write(dump(content))
    return sink.getvalue().to_pybytes()


def opened(parcel: pa.Scalar) -> Any:
    """Decompress and deserialize a payload created by :func:`serialize_payload`."""
    with pa.input_stream(parcel.as_buffer(), PAYLOAD_CODEC) as stream:
        return pickle.loads(stream.read())


def _deserialize_payloads(
    payloads: pa.ChunkedArray,
) -> tuple[Block, list[tuple[int, dict]]]:
    """Return the payloads' rows as one block, plus each payload's row count and sample counts."""
    bins, labels, counts = zip(*map(opened, payloads), strict=True)
    block = {"bins": stack_rows(bins), "label": np.concatenate(labels)}
    return block, list(zip(map(len, bins), counts, strict=True))


def grow_subtrees(
    data: TrainingSet,
    bundles: SubtreeBundles,
    learner: Learner,
    sampler: Sampler,
    seed: int,
) -> dict[range, DataFrame]:
    """Grow a subtree from every bundled leaf. The checkpointed waves hold most of the model."""
    grow = partial(
        _grow_local_subtrees, bundles.top, learner, data.task.classes, data.bin_bits
    )

    def build_payloads(
        wave: SubtreeBundles, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in load(batch["payload"]):
                yield from build_bundle_payloads(wave, block, sampler)

    def grow_bundle(payload_table: pa.Table) -> pa.Table:
        bundle = payload_table["bundle"][0].as_py()
        block, counts = _deserialize_payloads(payload_table["parcel"])
        rng = np.random.default_rng([seed, bundle])
        limit = MAX_CELLS_PER_BATCH // learner.features_per_split(
            block["bins"].shape[1]
        )
        subtrees = [
            dump(grow(block["bins"], leaves, sample, rng))
            for leaves, sample in _merged(
                _iter_leaf_samples(bundles, bundle, block, counts), limit
            )
        ]
        return pa.table(
            {"bundle": np.full(len(subtrees), bundle, np.int32), "branches": subtrees}
        )

    def grow_wave(bundle_ids: range) -> DataFrame:
        wave = bundles.among(bundle_ids)
        payload_df = data.blocks.frame.mapInArrow(
            lambda batches: build_payloads(wave, batches), PAYLOAD_SCHEMA
        )
        grouped = group_round_robin(payload_df, "bundle", len(bundle_ids))
        return checkpoint_and_release(grouped.applyInArrow(grow_bundle, SUBTREE_SCHEMA))

    spark = data.blocks.frame.sparkSession
    return {bundle_ids: grow_wave(bundle_ids) for bundle_ids in bundles.waves(spark)}


def _iter_leaf_samples(
    bundles: SubtreeBundles, bundle: int, block: Block, counts: list[tuple[int, dict]]
) -> Iterator[tuple[np.ndarray, Sample]]:
    """Yield the leaf IDs and sampled rows for each tree in the bundle.

    ``counts`` holds each payload's row count and per-tree sample counts. Floating-point labels
    are sorted so that rounding in their sums does not depend on shuffle order.
    """
    has_duplicates = any(
        sample_counts.max() > 1
        for _, by_tree in counts
        for sample_counts in by_tree.values()
    )
    for tree in bundles.trees_in(bundle):
        sample_counts = np.concatenate(
            [by_tree.get(tree, np.zeros(size, np.uint8)) for size, by_tree in counts]
        )
        rows = np.flatnonzero(sample_counts)
        if block["label"].dtype.kind == "f":
            rows = rows[np.lexsort([sample_counts[rows], block["label"][rows]])]
        weight = sample_counts[rows].astype(np.float64) if has_duplicates else None
        sample = Sample(rows, block["label"][rows].astype(np.float64), weight)
        yield bundles.leaves(block, rows, tree), sample


def _merged(
    leaf_samples: Iterable[tuple[np.ndarray, Sample]], limit: int
) -> Iterator[tuple[np.ndarray, Sample]]:
    """Concatenate consecutive samples, starting a new batch once one reaches ``limit`` rows."""
    batches, row_count = [], limit
    for leaves, sample in leaf_samples:
        if row_count >= limit:
            batches.append([])
            row_count = 0
        batches[-1].append((leaves, *sample))
        row_count += len(leaves)
    for batch in batches:
        fields = zip(*batch, strict=True)
        leaves, *sample = (
            None if parts[0] is None else np.concatenate(parts) for parts in fields
        )
        yield leaves, Sample(*sample)


def _grow_local_subtrees(
    top: Nodes,
    learner: Learner,
    classes: int,
    bin_bits: int,
    bins: np.ndarray,
    leaves: np.ndarray,
    sample: Sample,
    rng: np.random.Generator,
) -> tuple[np.ndarray, tuple]:
    """Grow a subtree from each distinct leaf, in the format ``attach_subtrees`` expects."""
    roots, row_nodes = np.unique(leaves, return_inverse=True)
    nodes = new_leaves(
        top.tree[roots], top.depth[roots], top.stats[roots], top.cut.dtype
    )
    if learner.random_thresholds and classes and sample.weight is None:
        return roots, tuple(
            grow_random_trees(nodes, learner, bins, sample, row_nodes, rng)
        )
    frontier = np.arange(len(roots))
    while len(frontier):
        first_child = nodes.size
        scanner = _TaskScanner(bins, sample, row_nodes, nodes.size, classes, bin_bits)
        nodes = split_nodes(nodes, frontier, bins.shape[1], learner, scanner, rng)
        frontier = filter_splittable_nodes(
            nodes, np.arange(first_child, nodes.size), learner
        )
        row_nodes = descend(nodes, bins, sample.rows, row_nodes, 1)
        in_frontier = np.zeros(nodes.size, bool)
        in_frontier[frontier] = True
        active_indices = np.flatnonzero(in_frontier.take(row_nodes))
        sample = sample.take(active_indices)
        row_nodes = row_nodes.take(active_indices)
    return roots, tuple(nodes)


class _TaskScanner(NamedTuple):
    """Computes split statistics over task-local rows. ``at`` holds each row's current node.

    If ``node_count`` is None, the scanner covers one chunk of nodes and ``at`` is relative to it.
    """

    bins: np.ndarray
    sample: Sample
    at: np.ndarray
    node_count: int | None
    classes: int
    bin_bits: int

    def runs(
        self, ids: np.ndarray, features_per_split: int
    ) -> Iterator[tuple[slice, _TaskScanner]]:
        """Split nodes into chunks by estimated cost, yielding a slice and scanner for each.

        For each candidate feature, a node costs one cell per row plus a small overhead per bin.
        """
        sample, node_positions = self._rows_in(ids)
        row_counts = np.bincount(node_positions, minlength=len(ids))
        cells = features_per_split * (row_counts + (1 << self.bin_bits) // 8)
        _, starts, chunk_ids = np.unique(
            (cells.cumsum() - cells) // MAX_RUN_CELLS,
            return_index=True,
            return_inverse=True,
        )
        if len(starts) == 1:
            yield slice(None), self._replace(
                sample=sample, at=node_positions, node_count=None
            )
            return
        order = np.argsort(
            chunk_ids.astype(np.min_scalar_type(len(starts)))[node_positions],
            kind="stable",
        )
        chunks = np.split(order, row_counts.cumsum()[starts[1:] - 1])
        for (start, stop), indices in zip(
            pairwise([*starts, len(ids)]), chunks, strict=True
        ):
            scanner = self._replace(
                sample=sample.take(indices),
                at=node_positions[indices] - start,
                node_count=None,
            )
            yield slice(start, stop), scanner

    def extremes(self, ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        return extremes(self.bins, *self._rows_in(ids), features)

    def histogram(
        self, ids: np.ndarray, features: np.ndarray, *thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and statistics of the non-empty histogram cells.

        Deep nodes have sparse histograms, so their non-empty cells are reindexed before counting.
        """
        sample, node_positions = self._rows_in(ids)
        if max(self.classes, 2) * len(ids) << self.bin_bits <= len(node_positions):
            row_data = self.bins, sample, node_positions
            dense = count_cells(
                self.bin_bits, self.classes, *row_data, features, *thresholds
            )
            cells = np.flatnonzero(dense.any(axis=0))
            return cells, dense[:, cells]
        cell_indices = histogram_cell_indices(
            self.bins, sample.rows, node_positions, self.bin_bits, features, *thresholds
        )
        is_nonempty = np.zeros(features.size << self.bin_bits, bool)
        is_nonempty[cell_indices] = True
        cells = np.flatnonzero(is_nonempty)
        compact_indices = np.empty(len(is_nonempty), np.int32)
        compact_indices[cells] = np.arange(len(cells))
        return cells, build_histogram(
            compact_indices.take(cell_indices), sample, len(cells), self.classes
        )

    def _rows_in(self, ids: np.ndarray) -> tuple[Sample, np.ndarray]:
        if self.node_count is None:
            return self.sample, self.at
        position_by_node = np.full(self.node_count, -1)
        position_by_node[ids] = np.arange(len(ids))
        node_positions = position_by_node.take(self.at)
        if node_positions.min() >= 0:
            return self.sample, node_positions
        matched_indices = np.flatnonzero(node_positions >= 0)
        return self.sample.take(matched_indices), node_positions.take(matched_indices)
