"""Exact quantiles and box plot statistics for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task. Here equal values are counted
first, and the counts are ranked across tasks, so a quantile is a lookup of two ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    floor,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import finite_or_null, is_finite
from tabulyst.operators.joins import join_lookup
from tabulyst.operators.ordering import running_totals
from tabulyst.support.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def summarize(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    frequency: str | None = None,
) -> DataFrame:
    """Compute exact summary statistics for each group.

    Returns ``n``, ``missing``, ``mean``, ``stddev``, ``minimum``, the quantiles and ``maximum``.
    Only finite values are used; the others count as ``missing``. ``stddev`` is the sample standard
    deviation, and a quantile ``p`` is interpolated linearly at the sorted position ``p * (n - 1)``.
    ``frequency`` names an optional column of frequency weights.
    """
    return _summarize_counts(_count_values(df, value, by, frequency), by, quantiles)


def summarize_approximately(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``n``, min, max and approximate quantiles in one pass, shuffling only the sketches.

    Each quantile's rank is off by at most ``rank_error * n``. The sketch is sized for half of
    that, to allow for the additional error from merging many sketches.
    """
    approx_quantiles = percentile_approx(
        col(value), list(quantiles.values()), round(2 / rank_error)
    )
    grouped = df.filter(is_finite(value)).groupBy(*map(col, by))
    return grouped.agg(
        count("*").alias("n"),
        F.min(col(value)).alias("minimum"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(col(value)).alias("maximum"),
    )


def group_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of each group."""
    return summarize(df, value, by, {"median": 0.5}).select(*map(col, by), "median")


def iqr_fences(
    q1: Column | float, q3: Column | float
) -> tuple[Column | float, Column | float]:
    """Return the lower and upper IQR fences, beyond which a value is an outlier."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, quartiles, whiskers and ``outliers`` of each group's finite values.

    The whiskers are the outermost values within the :func:`iqr_fences`. Null keys are excluded.
    """
    counts_df = checkpoint(_count_values(df.filter(is_finite(value)), value, by))
    summary_df = _summarize_counts(counts_df, by, QUARTILES)
    low, high = iqr_fences(F.col("q1"), F.col("q3"))
    within_fences = F.col("_value").between(
        low - FENCE_TOLERANCE, high + FENCE_TOLERANCE
    )
    return (
        join_lookup(counts_df, summary_df, by)
        .groupBy(*map(col, by), "n", "mean", *QUARTILES)
        .agg(
            F.min(when(within_fences, F.col("_value"))).alias("whisker_low"),
            F.max(when(within_fences, F.col("_value"))).alias("whisker_high"),
            F.sum(when(within_fences, 0).otherwise(F.col("_rows"))).alias("outliers"),
        )
    )


def _count_values(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], frequency: str | None = None
) -> DataFrame:
    row_count = count("*") if frequency is None else F.sum(col(frequency))
    finite_value = finite_or_null(col(value).cast("double")).alias("_value")
    return df.groupBy(*map(col, by), finite_value).agg(row_count.alias("_rows"))


def _summarize_counts(
    counts_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    value = F.col("_value")
    weight = when(value.isNotNull(), F.col("_rows")).otherwise(0)
    weighted_value = coalesce(value * F.col("_rows"), lit(0.0))
    ranked_df = running_totals(
        counts_df, [value], {"rank": weight, "mass": weighted_value}, by
    )

    n = coalesce(F.sum(weight), lit(0))
    mean = try_divide("total_mass", "total_rank")
    sum_of_squares = when(
        F.min(value) < F.max(value), F.sum(weight * (value - mean) ** 2)
    ).otherwise(0)
    return ranked_df.groupBy(*map(col, by)).agg(
        n.alias("n"),
        coalesce(F.sum(F.col("_rows") - weight), lit(0)).alias("missing"),
        F.max(mean).alias("mean"),
        when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("stddev"),
        F.min(value).alias("minimum"),
        *(
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max(value).alias("maximum"),
    )


def _quantile(probability: float) -> Column:
    position = (F.col("total_rank") - 1) * float(probability)
    lower, upper = (
        F.min(when(F.col("running_rank") > rank, F.col("_value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + F.max(position - floor(position)) * (upper - lower)
