"""Grouped counts, shares and means. All operators pre-aggregate before shuffling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from tabulyst.functions.columns import col, quote
from tabulyst.operators.ordering import top_k_per_group
from tabulyst.operators.table import wide_to_long
from tabulyst.support.storage import checkpoint

# A theta sketch with 2^14 entries is exact up to that count, with a 0.8% standard error above it.
SKETCH_BITS = 14


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(col(name)).distinct()


def with_share(
    counts: DataFrame, amount: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``share`` of its group's total ``amount``, or null if the total is 0.

    Totals are joined back because a window function would process each group in a single task.
    """
    if not group_cols:
        total = counts.agg(F.sum(amount)).scalar()
        return counts.withColumn("share", try_divide(col(amount), total))
    keyed = counts.withColumn("_group", struct(*map(col, group_cols)))
    totals = keyed.groupBy("_group").agg(F.sum(amount).alias("_total"))
    share = try_divide(col(amount), F.col("_total")).alias("share")
    return keyed.join(totals, "_group").select(*map(col, counts.columns), share)


def value_counts(
    df: DataFrame, name: str, by: Sequence[str] = (), dropna: bool = True
) -> DataFrame:
    """Count the ``rows`` per value and compute their ``share`` within each ``by`` group."""
    counts = _grouped(df, [*by, name], dropna).agg(count("*").alias("rows"))
    return with_share(counts, "rows", by)


def crosstab(df: DataFrame, *names: str, dropna: bool = True) -> DataFrame:
    """Count the ``rows`` for each observed combination of values."""
    return _grouped(df, names, dropna).agg(count("*").alias("rows"))


def group_mean(
    df: DataFrame, by: Sequence[str], values: Sequence[str], dropna: bool = True
) -> DataFrame:
    """Compute the number of ``rows`` and ``mean_<value>`` per group."""
    return _grouped(df, by, dropna).agg(*count_and_means(values))


def group_mean_sd(
    df: DataFrame, by: Sequence[str], value: str, sample: bool = False
) -> DataFrame:
    """Compute ``rows``, ``mean_<value>`` and ``std_<value>`` per group, e.g. to plot error bars."""
    stddev = stddev_samp(col(value)) if sample else stddev_pop(col(value))
    return _grouped(df, by, True).agg(
        *count_and_means([value]), stddev.alias(f"std_{value}")
    )


def count_and_means(values: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions ``rows`` and ``mean_<value>``."""
    return [count("*").alias("rows"), *(avg(col(v)).alias(f"mean_{v}") for v in values)]


def breakdowns(
    df: DataFrame, groupings: Sequence[Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate over several grouping sets in one pass.

    ``breakdown`` holds the slash-separated column names of each row's grouping set. Columns outside
    the set are null, and rows with a null key in a set are excluded from that set.
    """
    keys = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    grouped = df.groupingSets(
        [list(map(col, names)) for names in groupings], *map(col, keys)
    )
    agg_df = grouped.agg(F.grouping_id().alias("_set"), *aggregates)
    labels = []
    for names in groupings:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in names
        )
        condition = F.col("_set") == grouping_id
        for name in names:
            condition &= col(name).isNotNull()
        labels.append(when(condition, "/".join(names)))
    labelled = agg_df.select(coalesce(*labels).alias("breakdown"), "*").drop("_set")
    return labelled.filter(F.col("breakdown").isNotNull())


def breakdown_counts(df: DataFrame, groupings: Sequence[Sequence[str]]) -> DataFrame:
    """Compute :func:`value_counts` of each set's last column, grouped by the rest, in one pass."""
    counts = breakdowns(df, groupings, [count("*").alias("rows")])
    parent_keys = (
        when(
            F.col("breakdown") == "/".join(names),
            array(*(col(name).cast("string") for name in names[:-1])).cast(
                "array<string>"
            ),
        )
        for names in groupings
    )
    keyed = counts.withColumn("_parents", coalesce(*parent_keys))
    return with_share(keyed, "rows", ["breakdown", "_parents"]).drop("_parents")


def complete_grid(
    agg_df: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, Sequence],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Densify aggregated data so that every group has a row for each combination of ``levels``.

    Added rows have 0 in the ``counts`` columns and null elsewhere. Rows with unlisted levels are
    dropped, but their groups are kept. Keys in ``by`` must not be null.
    """
    if by:
        agg_df = checkpoint(agg_df)
        grid = agg_df.select(*map(col, by)).distinct()
    else:
        grid = agg_df.sparkSession.range(1).select()
    for name, values in levels.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.join(agg_df, [*by, *levels], "left").fillna(0, list(counts))


def dense_group_mean(
    df: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, Sequence],
    values: Sequence[str],
) -> DataFrame:
    """Compute :func:`group_mean` for every combination of observed group and listed ``levels``."""
    means = group_mean(
        df.dropna(subset=list(map(quote, by))), [*by, *levels], values, dropna=False
    )
    return complete_grid(means, by, levels, counts=["rows"])


def pivot_mean(
    df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence
) -> DataFrame:
    """Pivot the mean of ``value`` into one row per ``index`` and one column per listed level."""
    means = (
        avg(when(col(column) == level, col(value))).alias(str(level))
        for level in levels
    )
    return _grouped(df, index, True).agg(*means)


def distinct_counts(
    df: DataFrame, by: Sequence[str], value: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count each group's ``rows`` and, per condition, the distinct values among matching rows.

    Rows are first aggregated by group and value, with a flag per condition. This shuffles the
    distinct pairs once, distributed by value, whereas ``count_distinct`` would replicate each row
    per condition. Null keys form a group; null values are not counted.
    """
    flags = (bool_or(condition).alias(name) for name, condition in conditions.items())
    pairs = df.groupBy(*map(col, by), col(value)).agg(count("*").alias("rows"), *flags)
    counts = (
        count_if(col(name) & col(value).isNotNull()).alias(name) for name in conditions
    )
    return pairs.groupBy(*map(col, by)).agg(F.sum("rows").alias("rows"), *counts)


def approx_distinct_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count ``rows`` and estimate the ``distinct`` count per group, shuffling only sketches.

    A theta sketch is used because the estimate of ``hll_sketch_agg`` depends on the row order.
    """
    estimate = theta_sketch_estimate(theta_sketch_agg(col(value), SKETCH_BITS))
    return df.groupBy(*map(col, by)).agg(
        count("*").alias("rows"), estimate.alias("distinct")
    )


def top_groups(
    df: DataFrame, key: str, value: str, conditions: Mapping[str, Column], k: int
) -> DataFrame:
    """Return the top ``k`` keys by ``distinct`` count for each condition (``ranking``).

    Ties are broken by ascending key, nulls last. Keys with no matching values are excluded.
    """
    counts = distinct_counts(df, [key], value, conditions)
    long_df = wide_to_long(counts, list(conditions), "ranking", "distinct", keep=[key])
    order = [desc("distinct"), col(key).asc_nulls_last()]
    top_k = top_k_per_group(
        long_df.filter(F.col("distinct") > 0), k, order, by=["ranking"]
    )
    return top_k.select("ranking", "place", col(key), "distinct")


def _grouped(df: DataFrame, by: Sequence[str], dropna: bool) -> GroupedData:
    filtered = df.dropna(subset=list(map(quote, by))) if dropna else df
    return filtered.groupBy(*map(col, by))
