"""Distributed connected components for graphs whose nodes are fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tabulyst.support.batches import to_numpy
from tabulyst.support.storage import checkpoint

EDGE_SCHEMA = "node binary, root binary"


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``root``.

    ``links`` is an edge list with two binary columns. Each iteration contracts the edges in each
    partition into stars, then applies pointer jumping to redirect each edge to its root's root.
    A batch emits at most one edge per node, so high-degree nodes do not cause skew. The number of
    iterations is roughly logarithmic in the length of the longest path.
    """
    while True:
        contracted = links.toDF("node", "root").mapInArrow(
            _contract_edges_per_batch, EDGE_SCHEMA
        )
        stars = checkpoint(
            contracted.repartition("node").mapInArrow(
                _contract_edges_per_partition, EDGE_SCHEMA
            )
        )
        by_node = stars.union(stars.select("root", "root")).groupBy("node")
        roots = checkpoint(
            by_node.agg(F.min("root").alias("root"), F.max("root").alias("rival"))
        )
        if not roots.filter("root != rival").count():
            return roots.drop("rival")
        next_roots = roots.select(col("node").alias("root"), col("root").alias("next"))
        links = stars.join(next_roots.hint("merge"), "root").select("node", "next")


def assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and its component's minimum ``id`` as ``class_id``.

    Nodes missing from ``components`` are treated as singleton components.
    """
    members = nodes.select("node", "id").join(components.hint("merge"), "node", "left")
    members = checkpoint(members.withColumn("root", coalesce("root", "node")))
    min_ids = checkpoint(members.groupBy("root").agg(F.min("id").alias("class_id")))
    return members.drop("id").join(min_ids.hint("merge"), "root")


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return map(_contract_to_stars, batches)


def _contract_edges_per_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield _contract_to_stars(pa.concat_batches(edge_batches))


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(links.columns).unique().sort()
    endpoints = (to_numpy(pc.index_in(column, nodes)) for column in links.columns)
    roots = find_local_roots(len(nodes), *endpoints)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )
