"""Inspect a fitted model's tree structure and feature importances."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulyst.operators.trees.ensemble import TreeEnsemble
from tabulyst.operators.trees.nodes import Nodes, descend, leaf_threshold
from tabulyst.operators.trees.splitting import purity, split_gains
from tabulyst.operators.trees.training_set import bin_rows
from tabulyst.support.batches import aggregate_batches, load
from tabulyst.support.small import TooLargeError, small_frame

NODE_SCHEMA = (
    "node int, depth int, feature string, threshold double, rows bigint, "
    "class_rows array<bigint>, impurity double"
)


def tree_nodes(spark: SparkSession, model: TreeEnsemble, tree: int = 0) -> DataFrame:
    """Return the nodes of one classification tree. Node ``i`` has children ``2i`` and ``2i + 1``.

    Rows whose ``feature`` is at most ``threshold`` go to ``2i``. Both columns are null for leaves.
    """
    _check_listable(model)
    return small_frame(
        spark,
        sorted(node for node, _, _ in _traverse_best_first(model, tree)),
        NODE_SCHEMA,
    )


def forest_nodes(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Return :func:`tree_nodes` for every ``tree``, with row counts and split order.

    ``reaching`` is the number of rows of ``df`` that reach the node. ``split_order`` numbers each
    tree's splits from 1 in best-first order.
    """
    _check_listable(model)
    nodes = model.trees
    edges = model.edges
    trees = range(int(model.trees.tree.max()) + 1)

    def count_leaf_rows(batch: pa.RecordBatch) -> np.ndarray:
        bins = bin_rows(*batch.columns, edges)["bins"]
        rows = np.arange(len(batch))
        counts = np.zeros(nodes.size, np.int64)
        for tree in trees:
            np.add.at(counts, descend(nodes, bins, rows, tree, nodes.size), 1)
        return counts

    features_df = df.select(
        model.task.vector().alias("features"), lit([True]).alias("member")
    )
    row_counts = aggregate_batches(
        features_df, count_leaf_rows, summary_bytes=8 * nodes.size
    )
    row_counts = np.zeros(nodes.size, np.int64) if row_counts is None else row_counts
    for index in np.flatnonzero(nodes.is_split)[::-1]:
        row_counts[index] = (
            row_counts[nodes.left[index]] + row_counts[nodes.left[index] + 1]
        )
    records = [
        (tree, *node, split_order, row_counts[index])
        for tree in trees
        for node, split_order, index in _traverse_best_first(model, tree)
    ]
    schema = f"tree int, {NODE_SCHEMA}, split_order int, reaching bigint"
    return small_frame(df.sparkSession, records, schema)


def feature_importance(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    """Return each feature's share of the total impurity decrease, with its rank in ``place``."""
    if model.variants[0].method != "average":
        raise ValueError("boosted models do not keep the impurity of their nodes")
    names = _feature_names(model)
    criterion = model.variants[0].criterion

    def sum_subtree_gains(batch: pa.RecordBatch) -> np.ndarray:
        subtrees = (Nodes(*arrays) for _, arrays in load(batch["branches"]))
        return sum(_feature_gains(nodes, criterion, len(names)) for nodes in subtrees)

    if isinstance(model.trees, list):
        gains = np.zeros(len(names))
        for tree_group in model.trees:
            subtree_gains = aggregate_batches(
                tree_group.branches, sum_subtree_gains, summary_bytes=gains.nbytes
            )
            gains += _feature_gains(tree_group.bundles.top, criterion, len(names))
            gains += 0 if subtree_gains is None else subtree_gains
    else:
        gains = _feature_gains(model.trees, criterion, len(names))
    importances = dict(zip(names, (gains / (gains.sum() or 1)).tolist(), strict=True))
    ranked = sorted(names, key=lambda name: (-importances[name], name))
    rows = [(name, importances[name], rank) for rank, name in enumerate(ranked, 1)]
    return small_frame(spark, rows, "feature string, importance double, place int")


def _feature_names(model: TreeEnsemble) -> list[str]:
    features = model.task.features
    if isinstance(features, str):
        return [f"{features}[{position}]" for position in range(model.width)]
    return list(features)


def _feature_gains(nodes: Nodes, criterion: str, num_features: int) -> np.ndarray:
    # The root of an attached subtree appears twice, so deduplicate splits by their left child.
    internal_nodes = np.flatnonzero(nodes.is_split)
    internal_nodes = internal_nodes[
        np.unique(nodes.left[internal_nodes], return_index=True)[1]
    ]
    gains = np.maximum(split_gains(nodes, internal_nodes, criterion), 0)
    return np.bincount(nodes.feature[internal_nodes], gains, num_features)


def _check_listable(model: TreeEnsemble) -> None:
    if not model.task.classes or model.variants[0].method != "average":
        raise ValueError(
            "only the trees of classifiers that are not boosted can be listed"
        )
    if isinstance(model.trees, list):
        raise TooLargeError("this model is too large to list; limit its depth")


def _traverse_best_first(
    model: TreeEnsemble, tree: int
) -> Iterator[tuple[tuple, int | None, int]]:
    """Yield each node's record, split order and index, expanding the highest-gain node first."""
    nodes = model.trees
    criterion = model.variants[0].criterion
    names = _feature_names(model)
    heap = [(0.0, tree, 1)] if nodes.stats[tree].sum() else []
    split_counter = count(1)

    def is_split(index: int) -> bool:
        return nodes.cut[index] != leaf_threshold(nodes.cut.dtype)

    while heap:
        _, index, node_id = heapq.heappop(heap)
        name = threshold = split_order = None
        if is_split(index):
            feature = nodes.feature[index]
            cut = nodes.cut[index]
            split_order = next(split_counter)
            name = names[feature]
            threshold = cut if model.edges is None else model.edges[feature][cut]
            for side, child in enumerate(
                range(nodes.left[index], nodes.left[index] + 2)
            ):
                gain = (
                    split_gains(nodes, np.array([child]), criterion)[0]
                    if is_split(child)
                    else 0
                )
                heapq.heappush(heap, (-gain, child, 2 * node_id + side))
        counts = nodes.stats[index]
        impurity = (criterion == "gini") - purity(counts[:, None], criterion)[
            0
        ] / counts.sum()
        class_rows = counts.astype(np.int64).tolist()
        depth = int(nodes.depth[index])
        yield (
            node_id,
            depth,
            name,
            threshold,
            sum(class_rows),
            class_rows,
            impurity,
        ), split_order, index
