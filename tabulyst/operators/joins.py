"""Joins that align DataFrames on a unique id, and lookup joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from tabulyst.functions.columns import col
from tabulyst.support.storage import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SLICE = 1_000_000


def concat_columns(left: DataFrame, right: DataFrame, id_column: str) -> DataFrame:
    """Full outer join two DataFrames on a unique id, filling unmatched rows with nulls."""
    return left.join(right, id_column, "full")


def assign_aligned(
    df: DataFrame, source: DataFrame, id_column: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Compute ``columns`` on ``source`` and left join them to ``df`` on a unique id."""
    computed_df = source.select(
        id_column, *(expr.alias(name) for name, expr in columns.items())
    )
    return df.drop(*columns).join(computed_df, id_column, "left")


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key is in ``keys``."""
    return join_lookup(df, keys.select(on).distinct(), [on], "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key is not in ``keys``."""
    return join_lookup(df, keys.select(on).distinct(), [on], "left_anti")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    The lookup is broadcast if its estimated size is small enough, which avoids shuffling ``rows``.
    Otherwise each skewed key is salted to spread it across tasks in proportion to its row count.
    ``how`` must be an inner join or any type of left join.
    """
    lookup = checkpoint(lookup)
    if _estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        joined_df = rows.join(broadcast(lookup), list(on), how)
    else:
        joined_df = _salted_join(rows, lookup, list(on), how)
    added_columns = [name for name in joined_df.columns if name not in rows.columns]
    return joined_df.select(*map(col, rows.columns + added_columns))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with skewed keys salted by a generated row id, which also spreads duplicate rows.

    The ids can change when a task is retried, so the salted rows are checkpointed.
    """
    bucket_counts = rows.groupBy(*on).agg(
        ceil(count("*") / ROWS_PER_SLICE).alias("_slices")
    )
    skewed_keys = checkpoint(
        bucket_counts.filter("_slices > 1").select(struct(*on).alias("_key"), "_slices")
    )
    skewed_keys_bytes = _estimate_size_bytes(skewed_keys)
    if not skewed_keys_bytes:
        return rows.join(lookup.hint("merge"), on, how)
    skewed_keys = (
        broadcast(skewed_keys)
        if skewed_keys_bytes <= MAX_BROADCAST_BYTES
        else skewed_keys
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(skewed_keys, struct(*on) == F.col("_key"), "left").drop("_key")

    annotated_df = with_bucket_count(rows)
    salt = pmod(monotonically_increasing_id(), "_slices")
    skewed_df = checkpoint(
        annotated_df.filter("_slices IS NOT NULL").withColumn("_salt", salt)
    )
    salted_df = skewed_df.union(
        annotated_df.filter("_slices IS NULL").withColumn("_salt", lit(0))
    )
    all_salts = explode(sequence(lit(0), coalesce("_slices", lit(1)) - 1))
    replicated_lookup = (
        with_bucket_count(lookup)
        .withColumn("_salt", all_salts)
        .drop("_slices")
        .hint("merge")
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )
