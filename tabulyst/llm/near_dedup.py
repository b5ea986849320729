"""Near-duplicate text detection using weighted MinHash over TF-IDF shingles.

Two texts are linked if they share an LSH band and their weighted Jaccard similarity meets the
threshold. Duplicate groups are exactly the connected components of that graph, computed without
enumerating all pairs. Each text is first verified against the pivot (the most typical text) of each
of its buckets, which connects nearly all of a group regardless of its size. Only in buckets that
still span several components are the unmatched texts then compared with every member, in tiles of
bounded size.

Exact duplicates are merged first. Both sides of any skewed join are checkpoints or plain shuffles,
so that adaptive query execution can split the skewed partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabulyst.functions.columns import col
from tabulyst.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    assign_component_ids,
)
from tabulyst.llm.frames import fingerprint, unique_column_name
from tabulyst.llm.shingle_weights import (
    SimilarityConfig,
    unpack_profile,
    build_weighted_profiles,
)
from tabulyst.llm.texts import text_or_empty
from tabulyst.support.storage import checkpoint

TILE_SIDE_BYTES = 2 << 20
FLOAT_TOLERANCE = 1e-12


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, the smallest id in its group as ``class_id``, and a ``kept`` flag.

    Whole texts of any length are compared, ignoring case and ASCII punctuation. A text shorter than
    one shingle is compared on all its words; a text with no words only matches exact duplicates,
    with null treated as empty. Duplicate rows are preserved, a null id is never ``kept``, empty
    input returns no rows, and other columns are ignored.
    """
    groups_df = _assign_duplicate_groups(docs, similarity, id_column, text)
    is_representative = coalesce(F.col("id") == F.col("class_id"), lit(False))
    return groups_df.select(
        F.col("id").alias(id_column), "class_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken arbitrarily.
    """
    groups_df = _assign_duplicate_groups(docs, similarity, id_column, text)
    key_counts_df = groups_df.groupBy("root", struct("id", "node").alias("key")).count()
    first_key = F.min(struct(isnull("key.id"), "key", "count")).alias("first")
    representatives_df = checkpoint(
        key_counts_df.groupBy("root").agg(first_key).select("first.key", "first.count")
    )
    key_col = unique_column_name(docs, "key")
    join_key = struct(
        col(id_column).alias("id"), fingerprint(text_or_empty(text)).alias("node")
    )

    def filter_by_keys(keys_df: DataFrame) -> DataFrame:
        lookup_df = keys_df.select(F.col("key").alias(key_col)).hint("shuffle_hash")
        return docs.withColumn(key_col, join_key).join(lookup_df, key_col, "left_semi")

    deduped_df = filter_by_keys(representatives_df.filter("count = 1"))
    duplicate_keys_df = representatives_df.filter("count > 1")
    if duplicate_keys_df.count():
        deduped_df = deduped_df.union(
            filter_by_keys(duplicate_keys_df).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``id``, its text's ``node``, and its group's ``root`` and ``class_id``."""
    texts_df = docs.select(
        col(id_column).alias("id"),
        fingerprint(text_or_empty(text)).alias("node"),
        make_valid_utf8(text_or_empty(text)).alias("text"),
        octet_length(text_or_empty(text)).alias("bytes"),
    )
    fingerprints_df = checkpoint(texts_df.drop("text"))
    nodes_df = fingerprints_df.groupBy("node").agg(
        F.min("id").alias("id"), F.max("bytes").alias("bytes")
    )
    num_nodes, total_bytes = nodes_df.agg(count("*"), F.sum("bytes")).first()
    profiles = checkpoint(
        build_weighted_profiles(texts_df, num_nodes, total_bytes or 0, similarity)
    )
    components = _verified_components(profiles, similarity.threshold - FLOAT_TOLERANCE)
    return fingerprints_df.join(
        assign_component_ids(nodes_df, components).hint("merge"), "node"
    )


def _verified_components(profiles: DataFrame, threshold: float) -> DataFrame:
    size = octet_length("profile.shingles").alias("size")
    members_df = profiles.select(
        "node", "rarity", size, explode("buckets").alias("bucket")
    )
    pivot = F.min(struct("rarity", "node"))["node"].alias("pivot")
    pivots_df = members_df.groupBy("bucket").agg(pivot, count("*").alias("members"))
    shared_buckets_df = checkpoint(
        pivots_df.filter("members > 1").drop("members")
    ).hint("merge")
    members_df = checkpoint(
        members_df.drop("rarity")
        .join(shared_buckets_df, "bucket")
        .filter("node != pivot")
    )
    profiles = profiles.select("node", "profile").hint("merge")

    components = connected_components(
        _verify_pivot_edges(members_df, profiles, threshold)
    )
    tiles_df = checkpoint(_build_unresolved_tiles(members_df.drop("pivot"), components))
    edges_df = checkpoint(
        tiles_df.join(profiles, "node")
        .groupBy("bucket", "tile")
        .applyInArrow(lambda tile: _link_unmatched_nodes(tile, threshold), EDGE_SCHEMA)
    )
    return (
        connected_components(components.union(edges_df))
        if edges_df.count()
        else components
    )


def _verify_pivot_edges(
    members_df: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches):
        for batch in batches:
            sides = (
                map(pa.StructScalar.as_py, batch[name]) for name in ("profile", "other")
            )
            is_match = [
                _weighted_jaccard(*pair) >= threshold
                for pair in zip(*sides, strict=True)
            ]
            yield batch.select(["node", "root"]).filter(pa.array(is_match, pa.bool_()))

    pairs_df = members_df.select("node", F.col("pivot").alias("root")).distinct()
    profile_pairs_df = pairs_df.join(profiles, "node").join(
        profiles.toDF("root", "other"), "root"
    )
    return checkpoint(profile_pairs_df.mapInArrow(verify_pairs, EDGE_SCHEMA))


def _weighted_jaccard(profile: dict, other: dict) -> float:
    (shingles, weights, total), (other_shingles, other_weights, other_total) = map(
        unpack_profile, (profile, other)
    )
    indices = np.minimum(
        np.searchsorted(other_shingles, shingles), len(other_shingles) - 1
    )
    intersection = np.minimum(weights, other_weights[indices])[
        other_shingles[indices] == shingles
    ].sum(dtype=float)
    return intersection / (total + other_total - intersection)


def _build_unresolved_tiles(members_df: DataFrame, components: DataFrame) -> DataFrame:
    """Split multi-component buckets into tiles that pair each unmatched node with every member.

    Unmatched nodes (``stray``) are those outside the bucket's largest component. They are hashed
    across the rows of a tile grid, and all members across its columns. Buckets with identical
    members are deduplicated.
    """
    members_df = checkpoint(
        members_df.join(components.hint("merge"), "node", "left").withColumns(
            {"root": coalesce("root", "node"), "draw": xxhash64("node")}
        )
    )
    component_stats_df = members_df.groupBy("bucket", "root").agg(
        F.sum("size").alias("size"), bit_xor("draw").alias("members")
    )
    buckets_df = component_stats_df.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("largest"),
        _num_tile_splits(F.sum("size") - F.max("size")).alias("height"),
        _num_tile_splits(F.sum("size")).alias("width"),
        bit_xor("members").alias("members"),
    )
    unresolved_df = checkpoint(
        buckets_df.filter("height > 0").dropDuplicates(["members"])
    )
    is_unmatched = F.col("root") != F.col("largest")
    height = F.col("height")
    width = F.col("width")
    column_tiles = sequence(pmod("draw", width), height * width - 1, width)
    row_tiles = sequence(
        pmod("draw", height) * width, (pmod("draw", height) + 1) * width - 1
    )
    tile_id = explode(
        when(is_unmatched, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    )
    return members_df.join(unresolved_df.hint("merge"), "bucket").select(
        "bucket", tile_id.alias("tile"), "node", "root", is_unmatched.alias("stray")
    )


def _num_tile_splits(size: Column) -> Column:
    return ceil(size / TILE_SIDE_BYTES)


def _link_unmatched_nodes(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the components connected by the tile's unmatched nodes; return one edge per merge."""
    shingles, weights, totals = zip(
        *map(unpack_profile, tile["profile"].to_pylist()), strict=True
    )
    offsets = np.cumsum([0, *map(len, shingles)])
    vocabulary, shingles = np.unique(np.concatenate(shingles), return_inverse=True)
    weights = np.concatenate(weights)
    totals = np.array(totals)
    roots = tile["root"].combine_chunks().dictionary_encode()
    labels = roots.indices.to_numpy()
    merged_labels = np.arange(len(roots.dictionary))
    dense_weights = np.zeros(len(vocabulary), np.float32)
    for node_idx in np.flatnonzero(tile["stray"].to_numpy()):
        node_slice = slice(offsets[node_idx], offsets[node_idx + 1])
        dense_weights[shingles[node_slice]] = weights[node_slice]
        overlaps = np.minimum(dense_weights.take(shingles), weights)
        dense_weights[shingles[node_slice]] = 0
        intersections = np.add.reduceat(overlaps, offsets[:-1], dtype=float)
        is_match = intersections >= threshold * (
            totals + totals[node_idx] - intersections
        )
        matched_labels = merged_labels[[labels[node_idx], *labels[is_match]]]
        merged_labels[np.isin(merged_labels, matched_labels)] = matched_labels.min()
        if not merged_labels.any():
            break
    changed_labels = np.flatnonzero(merged_labels != np.arange(len(merged_labels)))
    root_ids = roots.dictionary
    return pa.table(
        {
            "node": root_ids.take(changed_labels),
            "root": root_ids.take(merged_labels[changed_labels]),
        }
    )
