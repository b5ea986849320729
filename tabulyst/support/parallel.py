"""Parallelism helpers for sizing partitions and running independent jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession

from tabulyst.support.storage import checkpoint

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MIN_OPERATIONS_PER_TASK = 2_000_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_tasks_for_operations(num_operations: int) -> int:
    """Return a suitable task count for an iteration of ``num_operations`` array operations."""
    return 2 + num_operations // MIN_OPERATIONS_PER_TASK


def ensure_min_partitions(df: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Repartition a scan with few splits across all cores, up to ``max_tasks``, before heavy work.

    A large table already has enough splits and is returned unchanged, without a shuffle.
    Round-robin partitioning prevents duplicate rows from causing skew.
    """
    target_partitions = min(get_parallelism(df.sparkSession), max_tasks or math.inf)
    if 2 * df.select().rdd.getNumPartitions() > target_partitions:
        return df
    return df.repartition(target_partitions)


def checkpoint_if_small(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint a small scan. Large scans are cheaper to reread than to copy."""
    repartitioned_df = ensure_min_partitions(df)
    return df if repartitioned_df is df else checkpoint(repartitioned_df)


def num_tasks_for_groups(spark: SparkSession, num_groups: int) -> int:
    """Return the task count for expensive groups: one per group, capped at several per core."""
    return min(
        max(num_groups, 1),
        max(16 * get_parallelism(spark), get_shuffle_partitions(spark)),
    )


def group_round_robin(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group by an integer ``key`` below ``num_groups``, partitioning the groups round-robin.

    Use this for groups that are cheap to shuffle but expensive to process. Hash partitioning would
    put several in one partition, and adaptive query execution would coalesce them further.
    """
    return df.repartitionById(
        num_tasks_for_groups(df.sparkSession, num_groups), key
    ).groupBy(key)


def cogroup_round_robin(
    left: DataFrame, right: DataFrame, key: str, num_groups: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, which may share lineage, using :func:`group_round_robin`."""
    # toDF assigns new expression IDs to the columns, without which a self-cogroup is ambiguous.
    grouped = (
        group_round_robin(df.toDF(*df.columns), key, num_groups) for df in (left, right)
    )
    return GroupedData.cogroup(*grouped)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group and return the results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
