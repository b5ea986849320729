"""Score a DataFrame by summing the votes of a tree ensemble of any size.

An *output* is one (training subset, model variant) pair. Both scoring strategies return one row
per input row and requested output, with the output index in ``_output`` and the summed votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby, pairwise, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from tabulyst.functions.numeric import integer_divide
from tabulyst.operators.table import union_by_name
from tabulyst.operators.trees.branches import (
    SubtreeBundles,
    DistributedTreeGroup,
    group_by_bundle,
    opened,
    serialize_payload,
)
from tabulyst.operators.trees.learners import Learner
from tabulyst.operators.trees.nodes import Nodes, descend, find_leaves, leaf_threshold
from tabulyst.operators.trees.splitting import ROUNDING_TOLERANCE
from tabulyst.operators.trees.training_set import (
    Block,
    Edges,
    bin_rows,
    subset_row_indices,
    stack_rows,
    take_rows,
)
from tabulyst.support.batches import aggregate_batches, dump, from_matrix, load
from tabulyst.support.pairing import (
    store_partitioned_blocks,
    map_groups_streaming,
    stream_past,
)
from tabulyst.support.parallel import (
    get_parallelism,
    ensure_min_partitions,
    num_tasks_for_groups,
)
from tabulyst.support.storage import checkpoint, checkpoint_and_release
from tabulyst.support.vectors import get_count_and_dimension

MAX_SLICE_BYTES = 64 << 20
# Working memory per row during tree traversal.
TRAVERSAL_BYTES = 64
# Small tables get one additional scoring task for every VOTES_PER_TASK votes per row.
VOTES_PER_TASK = 12
# Minimum number of tasks that split the subtrees for one row slice. Votes are summed per chunk.
MIN_LANES = 4
STRIP_ROWS = 4096
VOTE_CHUNK_SCHEMA = "strip bigint, votes binary"
# Stream the subtrees to every slice if that reads at most this many bytes per row and tree.
MAX_READ_BYTES_PER_VOTE = 200
MESSAGE_SCHEMA = "address int, turn int, payload binary"

# (tree index, variant index, row indices within a block, the tree's votes for those rows)
TreeVotes = tuple[int, int, np.ndarray, np.ndarray]


class EnsembleMetadata(NamedTuple):
    """Ensemble metadata needed by scoring tasks, excluding the tree nodes."""

    edges: Edges
    variants: tuple[Learner, ...]
    subsets: int
    classes: int

    @property
    def members(self) -> int:
        """The number of trees per subset."""
        return max(learner.trees for learner in self.variants)

    @property
    def vote_columns(self) -> list[str]:
        """One column name per class, or just one for regression and binary tasks (label 1)."""
        return [f"_vote_{i}" for i in range(self.classes if self.classes > 2 else 1)]

    def row_bytes(self, width: int) -> int:
        """Estimate the bytes needed to score one row with ``width`` features."""
        num_votes = len(self.variants) * len(self.vote_columns)
        return (
            width * (8 if self.edges is None else 1) + TRAVERSAL_BYTES + 8 * num_votes
        )

    def variants_of(self, tree: int) -> list[tuple[int, int]]:
        """Return ``(index, max_depth)`` for each variant that uses the tree, shallowest first."""
        member_index = tree % self.members
        by_depth = sorted(
            enumerate(self.variants), key=lambda entry: entry[1].max_depth
        )
        return [
            (index, learner.max_depth)
            for index, learner in by_depth
            if member_index < learner.trees
        ]

    def node_votes(self, nodes: Nodes) -> np.ndarray:
        """Return each node's class proportions, or its mean for regression and boosting."""
        has_class_counts = self.classes and self.variants[0].method == "average"
        weight = nodes.stats.sum(axis=1) if has_class_counts else nodes.stats[:, 0]
        return (
            nodes.stats[:, -len(self.vote_columns) :]
            / np.maximum(weight, ROUNDING_TOLERANCE)[:, None]
        )


class _ScoringSlices(NamedTuple):
    """Scoring input of ``rows`` rows, partitioned into ``total`` blocks."""

    blocks: DataFrame
    total: int
    rows: int
    lanes: int


def broadcast_votes(
    df: DataFrame,
    features: Column,
    wanted: Column,
    ballot: EnsembleMetadata,
    nodes: Nodes,
) -> DataFrame:
    """Broadcast a model that is known to be small and score rows within each partition."""
    broadcast_nodes = df.sparkSession.sparkContext.broadcast(tuple(nodes))
    width = len(ballot.vote_columns)
    num_variants = len(ballot.variants)
    trees = range(ballot.subsets * ballot.members)

    @arrow_udf("array<double>")
    def score_batch(vectors: pa.Array, flags: pa.Array) -> pa.Array:
        block = bin_rows(vectors, flags, ballot.edges)
        sums = np.zeros((len(vectors), ballot.subsets * num_variants * width))
        for output, rows, votes in _votes(
            Nodes(*broadcast_nodes.value), block, ballot, trees
        ):
            sums[rows, output * width : (output + 1) * width] = votes
        return from_matrix(sums)

    num_tasks = 1 + len(trees) * num_variants // VOTES_PER_TASK
    scored_df = ensure_min_partitions(df, num_tasks).withColumn(
        "_votes", score_batch(features, wanted)
    )
    return _explode_votes(scored_df, wanted, ballot)


def routed_votes(
    df: DataFrame,
    features: Column,
    wanted: Column,
    ballot: EnsembleMetadata,
    groves: Sequence[DistributedTreeGroup],
) -> DataFrame:
    """Score row slices against stored subtrees, for models that may be too large to broadcast.

    Small trees are streamed to every slice. Tree size grows with the training data, which would
    make that cost quadratic, so for large trees rows are shuffled to subtrees one wave at a time.
    """
    indexed_df = checkpoint(
        ensure_min_partitions(df).withColumn("_row", monotonically_increasing_id())
    )
    input_df = indexed_df.select(
        "_row", features.alias("features"), wanted.alias("flags")
    )
    num_rows, width = get_count_and_dimension(input_df, "features")
    # Each slice may read the whole model, so use idle cores for more tasks per slice, not more slices.
    num_slices = num_rows * ballot.row_bytes(width) // MAX_SLICE_BYTES + 1
    tasks_per_slice = max(
        MIN_LANES, math.ceil(2 * get_parallelism(df.sparkSession) / num_slices)
    )
    input_df = input_df.withColumn("slice", pmod(xxhash64("_row"), num_slices))
    blocks = store_partitioned_blocks(
        input_df, col("slice"), num_slices, partial(_pack_rows, ballot.edges)
    )

    slices = _ScoringSlices(blocks, num_slices, num_rows, tasks_per_slice)
    chunks_df = union_by_name(
        *(
            _compute_tree_group_votes(slices, ballot, tree_group)
            for tree_group in groves
        )
    )
    grouped = chunks_df.repartition(num_slices * tasks_per_slice, "strip").groupBy(
        "strip"
    )
    schema = "_row bigint, _votes array<double>"
    votes_df = grouped.applyInArrow(
        lambda chunk: _sum_chunk_votes(ballot, chunk), schema
    )
    return _explode_votes(
        indexed_df.join(votes_df.hint("merge"), "_row"), wanted, ballot
    )


def _explode_votes(
    scored_df: DataFrame, wanted: Column, ballot: EnsembleMetadata
) -> DataFrame:
    """Explode ``_votes`` into one row per requested output, with only that output's votes."""
    names = ballot.vote_columns
    num_variants = len(ballot.variants)
    num_outputs = ballot.subsets * num_variants
    if len(names) == 1:
        # Exploding the column directly would make Spark score twice, once to filter empty arrays.
        by_output = F.slice("_votes", 1, num_outputs)
        votes = {names[0]: col("_own")}
    else:
        starts = sequence(lit(1), lit(num_outputs * len(names)), lit(len(names)))
        by_output = transform(
            starts, lambda first: F.slice("_votes", first, len(names))
        )
        votes = {name: col("_own")[i] for i, name in enumerate(names)}
    flagged_df = scored_df.withColumn("_wanted", wanted)
    exploded_df = flagged_df.select("*", posexplode(by_output).alias("_output", "_own"))
    is_requested = col("_wanted")[integer_divide("_output", num_variants).cast("int")]
    return (
        exploded_df.filter(is_requested)
        .withColumns(votes)
        .drop("_votes", "_wanted", "_own")
    )


def _pack_rows(edges: Edges, batches: Iterator[pa.RecordBatch]) -> Block:
    return _concat_blocks(
        [
            {
                **bin_rows(batch["features"], batch["flags"], edges),
                "key": np.array(batch["_row"]),
                "slice": np.array(batch["slice"][:1]),
            }
            for batch in batches
        ]
    )


def _concat_blocks(blocks: list[Block]) -> Block:
    return {name: stack_rows([block[name] for block in blocks]) for name in blocks[0]}


def _compute_tree_group_votes(
    slices: _ScoringSlices, ballot: EnsembleMetadata, tree_group: DistributedTreeGroup
) -> DataFrame:
    """Score rows that reach a subtree root with that subtree, and the rest with the top levels."""
    first = tree_group.first_tree
    top = tree_group.bundles.top
    subtrees_df = tree_group.branches.select("branches")

    def estimate_subtree_bytes(batch: pa.RecordBatch) -> np.ndarray:
        sizes = np.zeros(top.size, np.float32)
        for roots, arrays in load(batch["branches"]):
            sizes[roots] = Nodes(*arrays).nbytes / max(len(roots), 1)
        return sizes

    sizes = aggregate_batches(
        subtrees_df, estimate_subtree_bytes, summary_bytes=4 * top.size
    )
    sizes = np.zeros(top.size) if sizes is None else sizes
    has_subtree = sizes > 0
    tree_bytes = float(sizes.sum()) / (int(top.tree.max()) + 1)

    def score_top_levels(block: Block) -> Iterator[pa.RecordBatch]:
        return _build_vote_chunks(
            block, ballot, _iter_top_votes(block, ballot, first, top, has_subtree)
        )

    def score_subtrees(
        block: Block, subtrees: Iterator[tuple]
    ) -> Iterator[pa.RecordBatch]:
        return _build_vote_chunks(
            block, ballot, _iter_subtree_votes(block, ballot, first, top, subtrees)
        )

    if (slices.total - 1) * tree_bytes <= MAX_READ_BYTES_PER_VOTE * slices.rows:
        subtree_votes = [
            stream_past(
                slices.blocks,
                subtrees_df,
                score_subtrees,
                VOTE_CHUNK_SCHEMA,
                slices.lanes,
            )
        ]
    else:
        bundles = tree_group.bundles.only(np.flatnonzero(has_subtree))
        subtree_votes = [
            _compute_wave_votes(
                slices,
                ballot,
                first,
                bundles.among(bundle_ids),
                wave_df,
                len(bundle_ids),
            )
            for bundle_ids, wave_df in tree_group.waves.items()
        ]
    return union_by_name(
        *subtree_votes, _map_slices(slices, score_top_levels, VOTE_CHUNK_SCHEMA)
    )


def _map_slices(
    slices: _ScoringSlices,
    map_fn: Callable[[Block], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in load(batch["block"])):
            yield from map_fn(block)

    return slices.blocks.mapInArrow(map_partition, schema)


def _compute_wave_votes(
    slices: _ScoringSlices,
    ballot: EnsembleMetadata,
    first: int,
    wave: SubtreeBundles,
    branches: DataFrame,
    num_bundles: int,
) -> DataFrame:
    """Shuffle rows to one wave's bundles and their votes back, then release both shuffles."""

    def score_bundle(
        bundle: int, messages: Iterator[pa.Scalar]
    ) -> Iterator[pa.RecordBatch]:
        subtrees = list(load(takewhile(lambda message: message.is_valid, messages)))
        for payloads in _batch_payloads(
            ballot, (opened(message) for message in messages if message.is_valid)
        ):
            block = _concat_blocks(payloads)
            offsets = np.cumsum([0, *(len(payload["row"]) for payload in payloads)])
            tree_votes = _iter_subtree_votes(
                block, ballot, first, wave.top, iter(subtrees)
            )
            for tree, group in groupby(tree_votes, key=itemgetter(0)):
                responses = [[] for _ in payloads]
                for _, variant, rows, votes in group:
                    source_rows = block["row"].take(rows)
                    bounds = pairwise(np.searchsorted(rows, offsets))
                    for response, (start, stop) in zip(responses, bounds, strict=True):
                        response.append(
                            (tree, variant, source_rows[start:stop], votes[start:stop])
                        )
                yield _build_message_batch(
                    block["slice"], tree, list(map(dump, responses))
                )

    def sum_slice_votes(
        _: int, messages: Iterator[pa.Scalar]
    ) -> Iterator[pa.RecordBatch]:
        responses = load(messages)
        return _build_vote_chunks(
            {"key": next(responses)},
            ballot,
            (entry for response in responses for entry in response),
        )

    def build_key_messages(block: Block) -> list[pa.RecordBatch]:
        return [_build_message_batch(block["slice"][:1], -1, [dump(block["key"])])]

    # Each bundle receives its subtrees first, then null end markers, then the rows.
    subtrees_with_markers = posexplode(array("branches", lit(None))).alias(
        "turn", "payload"
    )
    requests_df = _map_slices(
        slices, partial(_build_bundle_messages, ballot, first, wave), MESSAGE_SCHEMA
    )
    requests_df = branches.select(
        col("bundle").alias("address"), subtrees_with_markers
    ).union(requests_df)
    responses_df = map_groups_streaming(
        requests_df, num_bundles, score_bundle, MESSAGE_SCHEMA
    )
    responses_df = responses_df.union(
        _map_slices(slices, build_key_messages, MESSAGE_SCHEMA)
    )
    num_tasks = num_tasks_for_groups(branches.sparkSession, slices.total)
    return checkpoint_and_release(
        map_groups_streaming(
            responses_df, num_tasks, sum_slice_votes, VOTE_CHUNK_SCHEMA
        )
    )


def _build_bundle_messages(
    ballot: EnsembleMetadata, first: int, wave: SubtreeBundles, block: Block
) -> Iterator[pa.RecordBatch]:
    """Yield messages that route rows to bundles, deduplicating rows across each bundle's trees."""

    def iter_bundle_rows() -> Iterator[tuple[int, np.ndarray]]:
        for tree in wave.trees_in():
            rows = subset_row_indices(block, (first + tree) // ballot.members)
            for bundle, indices in group_by_bundle(
                wave.bundle_of.take(wave.leaves(block, rows, tree))
            ):
                yield bundle, rows.take(indices)

    for bundle, group in groupby(iter_bundle_rows(), key=itemgetter(0)):
        row_mask = np.zeros(len(block["key"]), bool)
        for _, rows in group:
            row_mask[rows] = True
        rows = np.flatnonzero(row_mask)
        payload = {name: take_rows(block[name], rows) for name in ("bins", "member")}
        payload |= {"row": rows.astype(np.int32), "slice": block["slice"][:1]}
        yield _build_message_batch([bundle], 2, [serialize_payload(payload)])


def _build_message_batch(
    addresses: Sequence[int], sort_key: int, payloads: list[bytes]
) -> pa.RecordBatch:
    columns = (
        np.array(addresses, np.int32),
        np.full(len(payloads), sort_key, np.int32),
        payloads,
    )
    return pa.record_batch(
        dict(zip(("address", "turn", "payload"), columns, strict=True))
    )


def _batch_payloads(
    ballot: EnsembleMetadata, payloads: Iterable[Block]
) -> Iterator[list[Block]]:
    """Batch payloads to about ``MAX_SLICE_BYTES``, regardless of how many rows a bundle receives."""
    batch, batch_bytes = [], 0
    for payload in payloads:
        batch.append(payload)
        batch_bytes += len(payload["row"]) * ballot.row_bytes(payload["bins"].shape[1])
        if batch_bytes >= MAX_SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_top_votes(
    block: Block,
    ballot: EnsembleMetadata,
    first: int,
    top: Nodes,
    has_subtree: np.ndarray,
) -> Iterator[TreeVotes]:
    values = ballot.node_votes(top)
    for tree in range(int(top.tree.max()) + 1):
        rows = subset_row_indices(block, (first + tree) // ballot.members)
        node_ids = tree
        depth = 0
        for variant, max_depth in ballot.variants_of(first + tree):
            if max_depth > depth:
                node_ids = descend(
                    top, block["bins"], rows, node_ids, max_depth - depth
                )
                depth = max_depth
                finished = np.flatnonzero(~has_subtree.take(node_ids))
            yield first + tree, variant, rows[finished], values.take(
                node_ids[finished], axis=0
            )


def _iter_subtree_votes(
    block: Block,
    ballot: EnsembleMetadata,
    first: int,
    top: Nodes,
    subtrees: Iterator[tuple],
) -> Iterator[TreeVotes]:
    @lru_cache(maxsize=1)
    def find_top_leaves(tree: int) -> tuple[np.ndarray, np.ndarray]:
        rows = subset_row_indices(block, (first + tree) // ballot.members)
        return rows, find_leaves(top, block["bins"], rows, tree)

    leaf_to_root = np.full(top.size, -1, np.int32)
    for roots, arrays in subtrees:
        nodes = Nodes(*arrays)
        values = ballot.node_votes(nodes)
        leaf_to_root[roots] = np.arange(len(roots))
        for tree in np.unique(top.tree[roots]).tolist():
            rows, leaves = find_top_leaves(tree)
            matched = np.flatnonzero(leaf_to_root.take(leaves) >= 0)
            rows, node_ids, depth = rows[matched], leaf_to_root[leaves[matched]], 0
            for variant, max_depth in ballot.variants_of(first + tree):
                if max_depth > depth:
                    depth = max_depth
                    node_ids = descend(
                        _truncate_at_depth(nodes, depth),
                        block["bins"],
                        rows,
                        node_ids,
                        depth,
                    )
                    within_depth = np.flatnonzero(nodes.depth.take(node_ids) <= depth)
                    votes = rows[within_depth], values.take(
                        node_ids[within_depth], axis=0
                    )
                yield first + tree, variant, *votes
        leaf_to_root[roots] = -1


def _truncate_at_depth(nodes: Nodes, depth: int) -> Nodes:
    """Return the nodes with all splits at ``depth`` or deeper converted to leaves."""
    pruned_ids = np.flatnonzero((nodes.depth >= depth) & nodes.is_split)
    if not len(pruned_ids):
        return nodes
    thresholds = nodes.cut.copy()
    left = nodes.left.copy()
    thresholds[pruned_ids], left[pruned_ids] = (
        leaf_threshold(thresholds.dtype),
        pruned_ids,
    )
    return nodes._replace(cut=thresholds, left=left)


def _build_vote_chunks(
    block: Block, ballot: EnsembleMetadata, tree_votes: Iterable[TreeVotes]
) -> Iterator[pa.RecordBatch]:
    """Sum votes over consecutive trees of a subset and yield chunks keyed by their first row ID."""
    keys = block["key"]
    for subset, group in groupby(
        tree_votes, key=lambda entry: entry[0] // ballot.members
    ):
        sums = np.zeros((len(ballot.variants), len(keys), len(ballot.vote_columns)))
        for _, variant, rows, votes in group:
            sums[variant][rows] += votes
        chunks = (
            slice(start, start + STRIP_ROWS)
            for start in range(0, len(keys), STRIP_ROWS)
        )
        payloads = [dump((subset, keys[chunk], sums[:, chunk])) for chunk in chunks]
        yield pa.record_batch({"strip": keys[::STRIP_ROWS], "votes": payloads})


def _sum_chunk_votes(ballot: EnsembleMetadata, partial_sums: pa.Table) -> pa.Table:
    """Sum one chunk's partial votes in a deterministic order that is independent of the shuffle."""
    partial_sums = list(load(partial_sums.sort_by("votes")["votes"]))
    keys = partial_sums[0][1]
    sums = np.zeros(
        (len(keys), ballot.subsets, len(ballot.variants), len(ballot.vote_columns))
    )
    for subset, _, votes in partial_sums:
        sums[:, subset] += votes.swapaxes(0, 1)
    return pa.table({"_row": keys, "_votes": from_matrix(sums.reshape(len(keys), -1))})


def _votes(
    nodes: Nodes, block: Block, ballot: EnsembleMetadata, trees: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each output's index, row indices and summed votes, scoring shallow variants first."""
    values = ballot.node_votes(nodes)
    num_variants = len(ballot.variants)
    max_node_depth = nodes.depth.max()
    for subset, subset_trees in groupby(trees, key=lambda tree: tree // ballot.members):
        rows = subset_row_indices(block, subset)
        sums = np.zeros((num_variants, len(rows), values.shape[1]))
        for tree in subset_trees:
            node_ids, depth = tree, 0
            for variant, max_depth in ballot.variants_of(tree):
                if not depth and max_depth >= max_node_depth:
                    node_ids = find_leaves(nodes, block["bins"], rows, tree)
                else:
                    node_ids = descend(
                        nodes, block["bins"], rows, node_ids, max_depth - depth
                    )
                depth = max_depth
                sums[variant] += values.take(node_ids, axis=0)
        for variant in range(num_variants):
            yield subset * num_variants + variant, rows, sums[variant]
