"""Pearson correlations over pairwise complete rows.

A correlation is null with fewer than two rows, or when either column is constant on those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, sqrt, stddev_pop, try_divide

from tabulyst.functions.columns import col
from tabulyst.functions.numeric import is_finite
from tabulyst.operators.table import wide_to_long
from tabulyst.support.batches import aggregate_batches, to_numpy
from tabulyst.support.small import small_frame


def correlate_with(
    df: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute ``pairs`` and ``correlation`` for every ``target`` and ``feature`` in one pass.

    Tasks compute the moments of all pairs with a few matrix products per batch, which is far
    cheaper than a SQL aggregate per pair.
    """
    names = list(dict.fromkeys([*targets, *features]))
    numeric_df = df.select(*(col(name).cast("double") for name in names))
    moments = aggregate_batches(
        numeric_df,
        _pair_moments,
        _merge_pair_moments,
        summary_bytes=48 * len(names) ** 2,
    )
    count, _, squares, products, mins, maxs = moments or np.zeros(
        (6, len(names), len(names))
    )
    has_variance = (mins < maxs) & (squares > 0)
    is_defined = has_variance & has_variance.T
    scale = np.sqrt(np.where(is_defined, squares * squares.T, 1))
    correlation = np.clip((products + products.T) / 2 / scale, -1, 1)
    np.fill_diagonal(correlation, 1)
    rows = [
        (
            names[a],
            names[b],
            int(count[a, b]),
            correlation[a, b] if is_defined[a, b] else None,
        )
        for a, b in product(map(names.index, targets), map(names.index, features))
    ]
    schema = "target string, feature string, pairs bigint, correlation double"
    return small_frame(df.sparkSession, rows, schema)


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``pairs`` and ``correlation`` for every ordered pair (``column_a``, ``column_b``)."""
    return correlate_with(df, names, names).toDF(
        "column_a", "column_b", "pairs", "correlation"
    )


def correlate_levels(
    df: DataFrame, target: str, categories: Sequence[str]
) -> DataFrame:
    """Compute the ``correlation`` of ``target`` with the 0/1 indicator of each category ``level``.

    The correlation is derived from each level's row count and target mean, so no indicator columns
    are materialized and any cardinality is supported.
    """
    valid_df = df.filter(is_finite(target))
    y = col(target).cast("double")
    n, mean, stddev, has_variance = valid_df.agg(
        F.count("*"), avg(y), stddev_pop(y), F.min(y) < F.max(y)
    ).first()
    levels = {name: col(name).cast("string") for name in categories}
    long_df = wide_to_long(valid_df, levels, value="level", keep=[target]).dropna(
        subset=["level"]
    )
    odds = try_divide(F.count("*"), n - F.count("*"))
    correlation = avg(y - mean) / stddev * sqrt(odds) if has_variance else lit(None)
    return long_df.groupBy("column_name", "level").agg(
        F.count("*").alias("rows"), correlation.cast("double").alias("correlation")
    )


def _pair_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Compute pairwise counts, means, centered sums of squares and products, minima and maxima.

    Entry ``[a, b]`` describes column ``a`` on the rows where both ``a`` and ``b`` are finite.
    """
    values = np.stack([to_numpy(column) for column in batch.columns])
    finite = np.isfinite(values)
    mask = finite.astype(np.float64)
    means = values.sum(1, where=finite, keepdims=True) / np.maximum(
        mask.sum(1, keepdims=True), 1
    )
    centered = np.where(finite, values - means, 0)

    count = mask @ mask.T
    offset = centered @ mask.T / np.maximum(count, 1)
    squares = centered**2 @ mask.T - count * offset**2
    products = centered @ centered.T - count * offset * offset.T
    mins = _pair_minimum(values, finite)
    maxs = -_pair_minimum(-values, finite)
    return count, offset + means, squares, products, mins, maxs


def _pair_minimum(values: np.ndarray, finite: np.ndarray) -> np.ndarray:
    """Compute pairwise minima, scanning complete rows once and only incomplete rows per pair."""
    filled = np.where(finite, values, np.inf)
    complete = finite.all(0)
    complete_mins = filled[:, complete].min(1, initial=np.inf, keepdims=True)
    incomplete_mins = [
        filled[:, mask & ~complete].min(1, initial=np.inf) for mask in finite
    ]
    return np.minimum(complete_mins, np.column_stack(incomplete_mins))


def _merge_pair_moments(left: tuple, right: tuple) -> tuple[np.ndarray, ...]:
    left_count, left_mean, left_squares, left_products, left_min, left_max = left
    right_count, right_mean, right_squares, right_products, right_min, right_max = right
    count = left_count + right_count
    delta = right_mean - left_mean
    right_weight = right_count / np.maximum(count, 1)
    return (
        count,
        left_mean + delta * right_weight,
        left_squares + right_squares + delta**2 * left_count * right_weight,
        left_products + right_products + delta * delta.T * left_count * right_weight,
        np.minimum(left_min, right_min),
        np.maximum(left_max, right_max),
    )
