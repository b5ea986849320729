"""Near-duplicate detection for embeddings using multi-pass, sorted random-projection LSH.

Each pass hashes every vector to the sign bits of its random projections, sorts the vectors by
hash, and compares each one with its neighbours in a sliding window. Vectors that share a hash
prefix form a bucket. Buckets larger than the window are compared exhaustively, so oversized
buckets do not reduce recall. The sorted sequence is split into blocks, and each task compares
the vectors within one block or between two blocks (a tile).

Only hashes are sorted. A full vector is joined into a pass only if it is in an oversized bucket,
or if a longer sign-bit sketch indicates that one of its neighbours may be similar. All other
entries are filtered out right after the sort, so they are neither stored nor shuffled again.

A pair found in several passes is counted only in the first. Tasks can therefore emit a link
count and a representative per vector without outputting the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tabulyst.functions.columns import col
from tabulyst.llm.components import (
    connected_components,
    find_local_roots,
    assign_component_ids,
)
from tabulyst.llm.embeddings import pack_embedding, paired_cosines, normalize_rows
from tabulyst.llm.frames import fingerprint
from tabulyst.operators.ordering import with_presorted_position
from tabulyst.support.batches import from_matrix, to_numpy
from tabulyst.support.storage import checkpoint
from tabulyst.support.vectors import row_slices, unpack_matrix

KEY_BITS = 48
SKETCH_KEYS = 4
BLOCK_ROWS = 512
FLOAT_TOLERANCE = 1e-12

BUCKET_KEY = ("pass", "group", "prefix")
CANDIDATE_SCHEMA = "node binary, pass int, group bigint, prefix bigint"
MATCH_SCHEMA = "node binary, root binary, links bigint"


@dataclass(frozen=True)
class SortPassConfig:
    """Configuration for the LSH sort passes.

    Attributes:
        prefix_bits: Number of leading hash bits that define a bucket.
        sketch_distance: Maximum Hamming distance between the sketches of a candidate pair.
    """

    count: int
    prefix_bits: int
    sketch_distance: int

    @classmethod
    def needed(
        cls, num_vectors: int, threshold: float, window: int, miss_rate: float
    ) -> SortPassConfig:
        """Choose settings that limit prefix and sketch misses to half of ``miss_rate`` each.

        The prefix length gives about one window per bucket for uniformly distributed vectors.
        """
        prefix_bits = min(
            KEY_BITS, max(1, math.ceil(math.log2(max(num_vectors / window, 1))))
        )
        p_flip = math.acos(threshold) / math.pi
        sketch_bits = SKETCH_KEYS * KEY_BITS
        p_collision = (1 - p_flip) ** prefix_bits
        num_passes = (
            math.ceil(math.log(miss_rate / 2) / math.log1p(-p_collision))
            if p_collision < 1
            else 1
        )
        distance_probs = [
            math.comb(sketch_bits, flips)
            * p_flip**flips
            * (1 - p_flip) ** (sketch_bits - flips)
            for flips in range(sketch_bits, 0, -1)
        ]
        return cls(
            num_passes,
            prefix_bits,
            int(np.count_nonzero(np.cumsum(distance_probs) > miss_rate / 2)),
        )


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    window: int = 32,
    miss_rate: float = 1e-4,
    id_column: str = "vec_id",
    vector: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates by linking vectors with cosine similarity of at least ``threshold``.

    If ``within`` is set, only rows with the same value in that column are linked.

    Returns each row's id, its number of links to other rows (``n_links``), the minimum id in its
    connected component (``component_id``), and whether the row has that id (``kept``). Pairs below
    the threshold are never linked. A pair exactly at the threshold is missed with probability at
    most ``miss_rate``, and more similar pairs are missed less often.

    Null vectors, zero vectors, vectors with any non-finite value and rows with a null ``within``
    value are never linked, nor are vectors of different dimensions. Duplicate rows link to each
    other, a null id is never ``kept``, empty input gives empty output, and other columns are
    ignored.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or window < 1:
        raise ValueError(
            "expected a threshold in (0, 1], a miss rate in (0, 1) and a window"
        )
    group_key = lit(0) if within is None else col(within)
    rows = df.select(
        col(id_column).alias("id"),
        size(col(vector)).alias("width"),
        when(group_key.isNotNull(), xxhash64(size(col(vector)), group_key)).alias(
            "group"
        ),
        pack_embedding(vector).alias("vector"),
    )
    content = concat(lpad(F.hex("group"), 16, "0").cast("binary"), "vector")
    rows = rows.withColumn("node", fingerprint(content))
    members = checkpoint(rows.select("id", "node"))
    nodes = checkpoint(
        rows.filter("node IS NOT NULL")
        .groupBy("node", "group", "width", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    config = SortPassConfig.needed(nodes.count(), threshold, window, miss_rate)
    tiles = _tiles(nodes, _build_candidate_windows(nodes, config, window, seed))
    matches = checkpoint(
        tiles.groupBy("pass", "low", "high").applyInArrow(
            lambda tile: _find_tile_matches(tile, threshold), MATCH_SCHEMA
        )
    )
    components = connected_components(
        matches.filter("node != root").select("node", "root")
    )
    partial_counts = matches.select("node", "links").union(
        nodes.select("node", F.col("copies") - 1)
    )
    link_counts = partial_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
    assignments = checkpoint(
        assign_component_ids(nodes, components).join(link_counts.hint("merge"), "node")
    )
    valid_df = members.filter("node IS NOT NULL")
    assigned_df = valid_df.join(assignments.hint("merge"), "node").select(
        "id", "n_links", "class_id"
    )
    invalid_df = members.filter("node IS NULL").select("id", lit(0), "id")
    return assigned_df.union(invalid_df).select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("class_id").alias("component_id"),
        coalesce(F.col("id") == F.col("class_id"), lit(False)).alias("kept"),
    )


def _sort_keys(num_keys: int, seed: int) -> Column:
    @arrow_udf("array<bigint>")
    def sort_keys(vectors: pa.Array, dims: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), num_keys), np.int64)
        bit_weights = 1 << np.arange(KEY_BITS)
        for dim in dims.unique().to_pylist():
            directions = np.random.default_rng(seed).standard_normal(
                (dim, num_keys * KEY_BITS)
            )
            indices = np.flatnonzero(to_numpy(dims) == dim)
            for rows in (
                indices[chunk]
                for chunk in row_slices(len(indices), num_keys * KEY_BITS)
            ):
                signs = (
                    normalize_rows(unpack_matrix(vectors.take(rows), dim)) @ directions
                    > 0
                )
                keys[rows] = signs.reshape(len(rows), num_keys, KEY_BITS) @ bit_weights
        return from_matrix(keys)

    return sort_keys("vector", "width")


def _build_candidate_windows(
    nodes: DataFrame, config: SortPassConfig, window: int, seed: int
) -> DataFrame:
    """Collect each candidate's ``position`` and window bounds (``first``, ``last``) per ``pass``.

    Positions are assigned after filtering, which can only move neighbours closer together.
    """
    keys = nodes.select(
        "node", "group", _sort_keys(SKETCH_KEYS + config.count, seed).alias("keys")
    )
    entries = checkpoint(keys).select(
        "node",
        "group",
        F.slice("keys", 1, SKETCH_KEYS).alias("sketch"),
        posexplode(F.slice("keys", SKETCH_KEYS + 1, config.count)).alias("pass", "key"),
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = _candidate_mask(batch, window, config.sketch_distance)
            yield batch.select(["node", *BUCKET_KEY]).filter(mask)

    sort_columns = ("pass", "group", "key", "node")
    candidates = with_presorted_position(
        entries.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("prefix", shiftright("key", KEY_BITS - config.prefix_bits))
        .mapInArrow(filter_candidates, CANDIDATE_SCHEMA)
    )
    buckets = candidates.groupBy(*BUCKET_KEY).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    oversized_buckets = checkpoint(
        buckets.filter(F.col("last") - F.col("first") > window)
    )
    window_struct = struct(
        "pass",
        "position",
        greatest(least("first", F.col("position") - window), lit(0)).alias("first"),
        greatest("last", F.col("position") + window).alias("last"),
    )
    with_bounds = candidates.join(
        oversized_buckets.hint("merge"), list(BUCKET_KEY), "left"
    )
    return with_bounds.groupBy("node").agg(collect_list(window_struct).alias("places"))


def _candidate_mask(
    entries: pa.RecordBatch, window: int, sketch_distance: int
) -> np.ndarray:
    """Flag sorted entries that are in an oversized bucket or have a similar sketch in their window.

    Entries near a batch boundary are always flagged because their windows are incomplete.
    """
    boundaries = np.any(
        [np.diff(to_numpy(entries[name])) for name in BUCKET_KEY], axis=0
    )
    bucket_ids = np.append(0, boundaries.cumsum())
    is_candidate = np.bincount(bucket_ids)[bucket_ids] > window
    is_candidate[:window] = is_candidate[-window:] = True
    signs = to_numpy(pc.list_flatten(entries["sketch"])).view(np.uint64)
    words = signs.reshape(-1, SKETCH_KEYS).T.copy()
    for lag in range(1, window + 1):
        similar = (
            np.bitwise_count(words[:, lag:] ^ words[:, :-lag]).sum(axis=0)
            <= sketch_distance
        )
        is_candidate[lag:] |= similar
        is_candidate[:-lag] |= similar
    return is_candidate


def _tiles(nodes: DataFrame, candidate_windows: DataFrame) -> DataFrame:
    """Replicate each vector to every (``low``, ``high``) block pair that its windows cover."""

    def block_index(field: str) -> Column:
        return expr(f"place.{field} div {BLOCK_ROWS}")

    return (
        nodes.join(candidate_windows.hint("merge"), "node")
        .withColumn("place", explode("places"))
        .withColumn(
            "other", explode(sequence(block_index("first"), block_index("last")))
        )
        .select(
            *("place.pass", "node", "group", "width", "vector", "copies", "places"),
            least(block_index("position"), "other").alias("low"),
            greatest(block_index("position"), "other").alias("high"),
        )
    )


def _find_tile_matches(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the new link count and local root of each vector with new links in this tile."""
    current_pass, low, high = (
        tile[name][0].as_py() for name in ("pass", "low", "high")
    )
    windows = tile["places"].combine_chunks()
    pass_ids, flat_positions, _, flat_window_ends = map(
        to_numpy, pc.list_flatten(windows).flatten()
    )
    # Default to an empty window, so a vector has no pairs in passes where it is not a candidate.
    positions, window_ends = np.zeros((2, pass_ids.max() + 1, len(tile)), np.int64) - [
        [[0]],
        [[1]],
    ]
    indices = pass_ids, to_numpy(pc.list_parent_indices(windows))
    positions[indices], window_ends[indices] = flat_positions, flat_window_ends
    blocks = positions[current_pass] // BLOCK_ROWS
    left, right = _find_similar_pairs(tile, blocks == low, blocks == high, threshold)
    groups = to_numpy(tile["group"])
    current_positions = positions[current_pass]
    mask = (current_positions[left] < current_positions[right]) & (
        groups[left] == groups[right]
    )
    left, right = left[mask], right[mask]
    for pass_id, (position, end) in enumerate(
        zip(positions[: current_pass + 1], window_ends)
    ):
        in_window = np.maximum(position[left], position[right]) <= np.minimum(
            end[left], end[right]
        )
        mask = in_window if pass_id == current_pass else ~in_window
        left, right = left[mask], right[mask]
    copies = to_numpy(tile["copies"])
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    )
    roots = tile["node"].take(find_local_roots(len(tile), left, right))
    matches = pa.table(
        {"node": tile["node"], "root": roots, "links": link_counts.astype(np.int64)}
    )
    return matches.filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.Table, is_left: np.ndarray, is_right: np.ndarray, threshold: float
) -> np.ndarray:
    dims = to_numpy(tile["width"])
    pairs = [np.zeros((2, 0), np.intp)]
    for dim in np.intersect1d(dims[is_left], dims[is_right]):
        side_indices = [
            np.flatnonzero(mask & (dims == dim)) for mask in (is_left, is_right)
        ]
        left, right = (
            unpack_matrix(tile["vector"].take(indices), dim) for indices in side_indices
        )
        cosines = normalize_rows(left) @ normalize_rows(right).T
        left_idx, right_idx = np.nonzero(cosines >= threshold - FLOAT_TOLERANCE)
        is_match = cosines[left_idx, right_idx] >= threshold + FLOAT_TOLERANCE
        borderline = np.flatnonzero(~is_match)
        for chunk in (borderline[rows] for rows in row_slices(len(borderline), dim)):
            is_match[chunk] = (
                paired_cosines(left[left_idx[chunk]], right[right_idx[chunk]])
                >= threshold
            )
        pairs.append(
            np.array(
                [
                    side_indices[0][left_idx[is_match]],
                    side_indices[1][right_idx[is_match]],
                ]
            )
        )
    return np.hstack(pairs)
