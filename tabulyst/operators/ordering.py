"""Distributed sorting, top-k, row numbering and running totals.

A window over a whole table, or over a skewed group, runs in one task. Here the rows are
range-partitioned instead. Each partition is numbered independently, then offset by the totals of
the preceding partitions. These totals form a table with one row per partition and group (a "run").
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    isnull,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.support.storage import checkpoint

COPIES_PER_SLICE = 100_000


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool = True, local: bool = False
) -> DataFrame:
    """Sort with nulls last, either globally or, with ``local``, within each partition."""
    order = [
        col(name).asc_nulls_last() if ascending else col(name).desc() for name in by
    ]
    return df.sortWithinPartitions(*order) if local else df.orderBy(*order)


def top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark keeps only that many rows per group and task before it shuffles,
    so skewed groups are not a bottleneck. For larger ``k``, use :func:`with_position`.
    """
    window = Window.partitionBy(*map(col, by)).orderBy(*map(col, order_by))
    return df.withColumn("place", row_number().over(window)).filter(F.col("place") <= k)


def head(
    df: DataFrame, k: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` lowest rows of each group; ``place`` 1 is the lowest."""
    return top_k_per_group(df, k, [col(name).asc_nulls_last() for name in order_by], by)


def tail(
    df: DataFrame, k: int, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` highest rows of each group; ``place`` 1 is the highest."""
    return top_k_per_group(df, k, [col(name).desc() for name in order_by], by)


def extremes(
    df: DataFrame, k: int, value: ColumnOrName, ties: Sequence[str]
) -> DataFrame:
    """Return the ``k`` highest and lowest rows, with ``side`` ('top' or 'bottom') and ``place``."""
    top_df = top_k_per_group(df, k, [col(value).desc(), *ties]).withColumn(
        "side", lit("top")
    )
    bottom_df = top_k_per_group(df, k, [col(value).asc_nulls_last(), *ties])
    return top_df.unionByName(bottom_df.withColumn("side", lit("bottom")))


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 0-based ``position`` within each group, and the group's ``total_rows``.

    ``order_by`` should be unique within a group, since tied rows go to the same partition.
    """
    order = [*map(col, by), *map(col, order_by)]
    return with_presorted_position(
        df.repartitionByRange(*order).sortWithinPartitions(*order), by
    )


def with_presorted_position(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number already sorted rows like :func:`with_position`, without repartitioning them."""
    partitioned_df = checkpoint(
        df.withColumns(
            {"_run": _partition_group_key(by), "_serial": monotonically_increasing_id()}
        )
    )
    stats_df = partitioned_df.groupBy("_run").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset, total = _partition_offset_and_total("_rows", by)
    offsets_df = stats_df.select(
        "_run", (offset - F.col("_first")).alias("_shift"), total.alias("total_rows")
    )
    return _join_partition_stats(partitioned_df, offsets_df, by).select(
        *map(col, df.columns),
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "total_rows",
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>``, which includes the current row, and ``total_<name>`` per amount.

    Amounts must not be null, and ``order_by`` should be unique within a group.
    """
    order = list(map(col, order_by))
    partitioned_df = _range_partition(df, order, by)
    stats_df = partitioned_df.groupBy("_run").agg(
        *(F.sum(col(amount)).alias(name) for name, amount in amounts.items())
    )
    window = (
        Window.partitionBy("_run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums, offset_cols, output_cols = {}, [], []
    for name, amount in amounts.items():
        offset, total = _partition_offset_and_total(name, by)
        local_sums[f"_within_{name}"] = F.sum(col(amount)).over(window)
        offset_cols += [offset.alias(f"_before_{name}"), total.alias(f"total_{name}")]
        running_total = F.col(f"_before_{name}") + F.col(f"_within_{name}")
        output_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    joined_df = _join_partition_stats(
        partitioned_df.withColumns(local_sums),
        stats_df.select("_run", *offset_cols),
        by,
    )
    return joined_df.select(*map(col, df.columns), *output_cols)


def with_lag(
    df: DataFrame, order_by: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the value of the ``previous`` row in the group, ordered by a unique ascending column."""
    partitioned_df = _range_partition(df, [col(order_by)], by)
    stats_df = partitioned_df.groupBy("_run").agg(
        max_by(col(value), col(order_by)).alias("_last")
    )
    boundary_df = stats_df.select(
        "_run", lag("_last").over(_partition_order_window(by)).alias("_carried")
    )
    local_lag = lag(struct(col(value))).over(
        Window.partitionBy("_run").orderBy(col(order_by))
    )
    previous = when(isnull("_inside"), F.col("_carried")).otherwise(
        F.col("_inside")[value]
    )
    joined_df = _join_partition_stats(
        partitioned_df.withColumn("_inside", local_lag), boundary_df, by
    )
    return joined_df.select(*map(col, df.columns), previous.alias("previous"))


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Each row ``count`` times, numbered from 0 in ``copy``.

    This undoes a ``groupBy(...).count()``. A row with very many copies is cut into slices that
    are expanded by different tasks.
    """
    last_index = col(count_column) - 1
    low_count_df = df.filter(col(count_column).between(1, COPIES_PER_SLICE)).withColumn(
        "_from", lit(0)
    )
    high_count_df = (
        df.filter(col(count_column) > COPIES_PER_SLICE)
        .withColumn(
            "_from", explode(sequence(lit(0), last_index, lit(COPIES_PER_SLICE)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_from")
    )
    copy_indices = sequence(
        "_from", least(F.col("_from") + (COPIES_PER_SLICE - 1), last_index)
    )
    return (
        low_count_df.unionByName(high_count_df)
        .withColumn("copy", explode(copy_indices))
        .drop("_from")
    )


def rank_with_duplicates(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive ``position`` to a table that may contain any number of duplicate rows."""
    counts_df = df.groupBy(*map(col, df.columns)).agg(count("*").alias("_copies"))
    ranked_df = running_totals(counts_df, order_by, {"copies": "_copies"})
    position = F.col("running_copies") - F.col("_copies") + F.col("copy")
    return repeat_rows(ranked_df, "_copies").select(
        position.alias("position"), *map(col, df.columns)
    )


def _range_partition(
    df: DataFrame, order: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add the ``_run`` key.

    Range boundaries are sampled, so the result is checkpointed to keep them stable when reused.
    """
    return checkpoint(
        df.repartitionByRange(*map(col, by), *order).withColumn(
            "_run", _partition_group_key(by)
        )
    )


def _partition_group_key(by: Sequence[str]) -> Column:
    """Build a join key from the group columns and partition id. The struct makes it null-safe."""
    return struct(*map(col, by), spark_partition_id().alias("_range"))


def _partition_order_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(F.col("_run")[name] for name in by)).orderBy(
        "_run._range"
    )


def _partition_offset_and_total(
    amount: str, by: Sequence[str]
) -> tuple[Column, Column]:
    """Sum a per-partition ``amount`` over the group's preceding partitions and over all of them."""
    group_window = _partition_order_window(by)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return coalesce(F.sum(amount).over(preceding_window), lit(0)), F.sum(amount).over(
        full_window
    )


def _join_partition_stats(
    rows: DataFrame, runs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the per-partition statistics in ``runs`` to ``rows``.

    Without groups, ``runs`` has one row per partition and is small enough to broadcast.
    """
    return rows.join(runs if by else broadcast(runs), "_run")
