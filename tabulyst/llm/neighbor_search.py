"""Approximate nearest neighbour search by cosine similarity, using a k-means tree over all rows.

Each query traverses the tree in best-bin-first order. The number of leaves to probe is calibrated
by finding the exact neighbours of a query sample in one scan, then increasing the leaf count until
the sample reaches the target recall. Rows are packed into bounded-size shards in leaf order, so a
large leaf spans several shards. Queries are routed only to the shards that hold their leaves, in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tabulyst.functions.columns import col
from tabulyst.llm.embeddings import pack_embedding, paired_cosines, normalize_rows
from tabulyst.llm.frames import bounded_sample
from tabulyst.llm.kmeans_tree import KMeansTree
from tabulyst.llm.saving import load_model, save_model
from tabulyst.operators.joins import join_lookup
from tabulyst.support.batches import aggregate_batches, to_numpy
from tabulyst.support.parallel import get_parallelism
from tabulyst.support.small import collect_bounded, small_frame
from tabulyst.support.storage import checkpoint
from tabulyst.support.vectors import row_slices, unpack_matrix

TILE_SIDE_VALUES = 1 << 21
MIN_LEAF_SAMPLE = 8
QUERIES_PER_BATCH = 256
PROBE_GROWTH_FACTOR = 1.1
FLOAT_TOLERANCE = 1e-12

PAIR_SCHEMA = "query_id bigint, id bigint, score double"
PROBE_SCHEMA = "id bigint, vector binary, shard bigint, leaves array<int>"


@dataclass(frozen=True)
class VectorIndex:
    """A vector index holding all valid ``rows`` with their ``leaf``, and row counts per tree node.

    Vectors that are null, zero, contain non-finite values or differ from the most common dimension
    are excluded as both candidates and queries, as are null ids. Rows are deduplicated by id.
    Other columns are ignored.
    """

    rows: DataFrame
    tree: KMeansTree
    sizes: np.ndarray
    id_column: str
    vector: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        branching: int = 32,
        leaf_rows: int = 64,
        sample_values: int = 1 << 22,
        seed: int = 0,
    ) -> VectorIndex:
        """Fit the tree on a random sample of at most ``sample_values`` floats; index all rows."""
        valid_df = _select_valid_vectors(df, id_column, vector)
        num_rows, width = valid_df.agg(
            count("*"), mode("width", deterministic=True)
        ).first()
        width = width or 1
        valid_df = valid_df.filter(F.col("width") == width).drop("width")
        sample = bounded_sample(
            valid_df, "id", max(1, sample_values // width), seed
        ).toArrow()
        points = _unpack_unit_vectors(sample.sort_by("id")["vector"], width).astype(
            np.float32
        )
        leaf_points = max(MIN_LEAF_SAMPLE, leaf_rows * len(points) // max(num_rows, 1))
        tree = KMeansTree.fit(points, branching, leaf_points, seed)

        @arrow_udf("int")
        def assign_leaf(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.descend(_unpack_unit_vectors(vectors, width)))

        rows = checkpoint(valid_df.withColumn("leaf", assign_leaf("vector")))
        return cls(rows, tree, _leaf_sizes(rows, tree), id_column, vector)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        id_column: str = "vec_id",
        vector: str = "embedding",
    ) -> VectorIndex:
        """Load an index written by :meth:`save`. ``id_column`` and ``vector`` are query columns."""
        tree = load_model(spark, KMeansTree, f"{folder}/tree")
        rows = spark.read.parquet(f"{folder}/rows")
        return cls(rows, tree, _leaf_sizes(rows, tree), id_column, vector)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, tree last so that a partial write cannot be opened."""
        self.rows.write.parquet(f"{folder}/rows")
        save_model(self.rows.sparkSession, self.tree, f"{folder}/tree")

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.tree.centers.shape[1]

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_size: int = 400,
        seed: int = 0,
    ) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, the neighbour's id and the exact cosine similarity
        as ``score``; ties go to the smaller id. A query has fewer than ``k`` results only if the
        index has too few rows, and none if it is empty. The number of leaves to probe is calibrated
        to ``recall`` on at most ``sample_size`` random queries.
        """
        valid_df = _select_valid_vectors(queries, self.id_column, self.vector)
        valid_df = checkpoint(
            valid_df.filter(F.col("width") == self.width).drop("width")
        )
        visits = self._calibrate(
            bounded_sample(valid_df, "id", sample_size, seed).toArrow(), k, recall
        )
        search_tile = partial(_search_tile, self.width, k)
        tiles = self._tiles(valid_df, k, visits).groupBy("shard", "block")
        candidates_df = tiles.applyInArrow(lambda tile: search_tile(tile), PAIR_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), F.col("id").alias(self.id_column), "score"
        ).filter(F.col("rank") <= k)

    def _calibrate(self, query_sample: pa.Table, k: int, recall: float) -> int:
        """Return how many leaves to probe to reach the target ``recall``.

        The sample's mean recall minus two standard errors must meet the target.
        """
        num_leaves = int(np.count_nonzero(self.sizes))
        ground_truth = query_sample and aggregate_batches(
            self.rows,
            partial(_exact_neighbors, query_sample, self.width, k),
            lambda left, right: _top_k_per_query(pa.concat_tables([left, right]), k),
            summary_bytes=32 * k * len(query_sample),
        )
        if not ground_truth:
            return num_leaves
        query_ids = to_numpy(ground_truth["query_id"])
        neighbor_leaves = to_numpy(ground_truth["leaf"])
        probe_ranks = []
        for query_id, point in zip(
            to_numpy(query_sample["id"]),
            _unpack_unit_vectors(query_sample["vector"], self.width),
        ):
            leaf_ranks = np.zeros(len(self.sizes))
            leaf_ranks[
                _select_probe_leaves(self.tree, self.sizes, point, num_leaves, k)
            ] = np.arange(num_leaves)
            probe_ranks.append(leaf_ranks[neighbor_leaves[query_ids == query_id]])
        visits = 1
        while visits < num_leaves:
            recalls = np.array(
                [(ranks < visits).mean() for ranks in probe_ranks if len(ranks)]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                break
            visits = math.ceil(visits * PROBE_GROWTH_FACTOR)
        return visits

    def _tiles(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Assign rows (with ``leaf``) and queries (with ``leaves``) to shards and query blocks."""
        spark = queries.sparkSession
        tile_side = max(1, TILE_SIDE_VALUES // self.width)
        shard_rows = min(tile_side, int(self.sizes.sum()) // get_parallelism(spark) + 1)
        route = partial(_route_queries, self.tree, self.sizes, shard_rows, visits, k)
        routed_df = checkpoint(queries.mapInArrow(route, PROBE_SCHEMA))
        block_counts_df = routed_df.groupBy("shard").agg(
            ceil(count("*") / tile_side).alias("blocks")
        )
        leaf_ranges = zip(
            range(len(self.sizes)), self.sizes.cumsum() - self.sizes, self.sizes
        )
        leaf_ranges = small_frame(
            spark, leaf_ranges, "leaf int, start bigint, size bigint"
        )
        shard = expr(f"(start + pmod(xxhash64(id), size)) div {shard_rows}").alias(
            "shard"
        )
        sharded_df = self.rows.join(broadcast(leaf_ranges), "leaf").select(
            "id", "vector", "leaf", shard
        )
        combined_df = join_lookup(
            sharded_df.unionByName(routed_df, allowMissingColumns=True),
            block_counts_df,
            ["shard"],
        )
        all_blocks = sequence(lit(0), F.col("blocks") - 1)
        query_block = array(pmod(xxhash64("id"), F.col("blocks")))
        block = explode(when(isnull("leaves"), all_blocks).otherwise(query_block))
        return combined_df.withColumn("block", block).drop("blocks")


def _select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    content = struct(
        pack_embedding(vector).alias("vector"), size(col(vector)).alias("width")
    )
    packed_df = df.select(
        col(id_column).cast("bigint").alias("id"), content.alias("content")
    )
    first_valid = F.min(when(isnotnull("content.vector"), F.col("content"))).alias(
        "content"
    )
    return packed_df.groupBy("id").agg(first_valid).select("id", "content.*").dropna()


def _leaf_sizes(rows: DataFrame, tree: KMeansTree) -> np.ndarray:
    counts = dict(
        collect_bounded(rows.groupBy("leaf").count(), len(tree.centers), "leaves")
    )
    return np.array([counts.get(node, 0) for node in range(len(tree.centers))])


def _unpack_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return normalize_rows(unpack_matrix(vectors, width))


def _select_probe_leaves(
    tree: KMeansTree, sizes: np.ndarray, point: np.ndarray, visits: int, k: int
) -> list[int]:
    """Return the first ``visits`` non-empty leaves, or more if needed to exceed ``k`` rows."""
    leaves, num_rows = [], 0
    for leaf in filter(sizes.item, tree.best_bins(point)):
        leaves.append(leaf)
        num_rows += sizes.item(leaf)
        if len(leaves) >= visits and num_rows > k:
            break
    return leaves


def _route_queries(
    tree: KMeansTree,
    sizes: np.ndarray,
    shard_rows: int,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, listing the leaves to probe in that shard."""
    leaf_ends = sizes.cumsum()
    shards_by_leaf = list(
        map(range, (leaf_ends - sizes) // shard_rows, (leaf_ends - 1) // shard_rows + 1)
    )
    for batch in batches:
        for queries in pa.table(batch).to_batches(QUERIES_PER_BATCH):
            routes = {}
            for query_idx, point in enumerate(
                _unpack_unit_vectors(queries["vector"], tree.centers.shape[1])
            ):
                for leaf in _select_probe_leaves(tree, sizes, point, visits, k):
                    for shard in shards_by_leaf[leaf]:
                        routes.setdefault((query_idx, shard), []).append(leaf)
            query_idx, shard = np.array(list(routes), np.int64).reshape(-1, 2).T
            routed = queries.take(query_idx).append_column("shard", pa.array(shard))
            yield routed.append_column(
                "leaves", pa.array(routes.values(), pa.list_(pa.int32()))
            )


def _search_tile(width: int, k: int, tile: pa.Table) -> pa.Table:
    queries = tile.filter(tile["leaf"].is_null())
    rows = tile.filter(tile["leaves"].is_null())
    query_indices = to_numpy(pc.list_parent_indices(queries["leaves"].combine_chunks()))
    queries_by_leaf = _group_by_key(
        to_numpy(pc.list_flatten(queries["leaves"])), query_indices
    )
    rows = _drop_excess_duplicates(rows, k)
    rows_by_leaf = _group_by_key(to_numpy(rows["leaf"]), np.arange(len(rows)))
    candidate_groups = (
        (queries_by_leaf[leaf], rows_by_leaf[leaf])
        for leaf in queries_by_leaf.keys() & rows_by_leaf.keys()
    )
    return _nearest(queries, rows, candidate_groups, width, k).drop_columns("leaf")


def _exact_neighbors(
    queries: pa.Table, width: int, k: int, batch: pa.RecordBatch
) -> pa.Table:
    rows = _drop_excess_duplicates(pa.table(batch), k)
    return _nearest(
        queries, rows, [(np.arange(len(queries)), np.arange(len(rows)))], width, k
    )


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def _drop_excess_duplicates(rows: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids per vector. Duplicates tie, so no others reach the top k."""
    return _top_k_per_group(rows, "vector", [("id", "ascending")], k + 1)


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    return _top_k_per_group(
        pairs, "query_id", [("score", "descending"), ("id", "ascending")], k
    )


def _top_k_per_group(
    table: pa.Table, key: str, order: list[tuple[str, str]], k: int
) -> pa.Table:
    table = table.sort_by([(key, "ascending"), *order])
    keys = to_numpy(table[key])
    in_top_k = np.ones(len(table), bool)
    in_top_k[k:] = keys[k:] != keys[:-k]
    return table.filter(in_top_k)


def _nearest(
    queries: pa.Table,
    rows: pa.Table,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
    width: int,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidates, shortlisted by matrix products, then rescored."""
    query_vectors, row_vectors = (
        unpack_matrix(table["vector"], width) for table in (queries, rows)
    )
    unit_queries = normalize_rows(query_vectors)
    unit_rows = normalize_rows(row_vectors)
    query_ids = to_numpy(queries["id"])
    row_ids = to_numpy(rows["id"])
    top_scores = np.full((len(queries), k), -2.0)
    shortlist = [np.zeros((3, 0))]
    for query_indices, row_indices in candidate_groups:
        for query_batch in (
            query_indices[chunk]
            for chunk in row_slices(len(query_indices), len(row_indices))
        ):
            cosines = unit_queries[query_batch] @ unit_rows[row_indices].T
            cosines[query_ids[query_batch, None] == row_ids[row_indices]] = -np.inf
            top_scores[query_batch] = np.partition(
                np.hstack([top_scores[query_batch], cosines]), -k
            )[:, -k:]
            query_idx, row_idx = np.nonzero(
                cosines >= top_scores[query_batch, :1] - FLOAT_TOLERANCE
            )
            shortlist.append(
                np.array(
                    [
                        query_batch[query_idx],
                        row_indices[row_idx],
                        cosines[query_idx, row_idx],
                    ]
                )
            )
    *pairs, cosines = np.hstack(shortlist)
    query_idx, row_idx = np.array(pairs, np.intp)
    meets_cutoff = cosines >= top_scores[query_idx, 0] - FLOAT_TOLERANCE
    query_idx = query_idx[meets_cutoff]
    row_idx = row_idx[meets_cutoff]
    scores = np.empty(meets_cutoff.sum())
    for chunk in row_slices(len(scores), width):
        scores[chunk] = paired_cosines(
            query_vectors[query_idx[chunk]], row_vectors[row_idx[chunk]]
        )
    candidates = {
        "query_id": query_ids[query_idx],
        "id": row_ids[row_idx],
        "score": scores,
    }
    return _top_k_per_query(
        pa.table({**candidates, "leaf": rows["leaf"].take(row_idx)}), k
    )
