"""Column-by-column outlier removal using fixed bounds or IQR fences."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tabulyst.functions.columns import col
from tabulyst.functions.numeric import finite_or_null, is_finite
from tabulyst.operators.quantiles import iqr_fences, summarize
from tabulyst.operators.table import filter_rows
from tabulyst.support.small import small_frame
from tabulyst.support.storage import checkpoint


@dataclass(frozen=True)
class Limit:
    """Inclusive bounds on the values of one column. Missing values fail the check."""

    column: str
    low: float = -math.inf
    high: float = math.inf

    @property
    def holds(self) -> Column:
        """True if the value is finite and within bounds; otherwise false or null."""
        return is_finite(self.column) & col(self.column).between(self.low, self.high)


def trim_outliers(df: DataFrame, limits: Sequence[Limit]) -> DataFrame:
    """Return the rows that satisfy all limits."""
    return filter_rows(df, *(limit.holds for limit in limits))


def first_violated_limit(limits: Sequence[Limit]) -> Column:
    """Return the column name of the first limit a row violates, or null if it violates none."""
    return coalesce(
        *(when(limit.holds, None).otherwise(limit.column) for limit in limits)
    )


def whisker_limits(df: DataFrame, columns: Sequence[str]) -> list[Limit]:
    """Compute the IQR fences of each column in turn, using only rows within the earlier fences."""
    limits: list[Limit] = []
    for name in columns:
        quartiles = (
            summarize(trim_outliers(df, limits), name).select("q1", "q3").first()
        )
        limits.append(
            Limit(name)
            if quartiles.q1 is None
            else Limit(name, *iqr_fences(quartiles.q1, quartiles.q3))
        )
    return limits


def trim_counts(df: DataFrame, limits: Sequence[Limit]) -> DataFrame:
    """Count the input, missing, outlier and output rows of each ``stage``, numbered from 1."""
    return _count_rows_by_stage(
        _explode_by_stage(df, limits).withColumn("count", lit(1)), limits
    )


def trim_audit(df: DataFrame, limits: Sequence[Limit]) -> DataFrame:
    """Return :func:`trim_counts` with the min, max, median and mean of each stage's input."""
    stage_inputs_df = checkpoint(
        _explode_by_stage(df, limits).groupBy("stage", "value", "kept").count()
    )
    summary_df = summarize(
        stage_inputs_df, "value", ["stage"], {"median": 0.5}, frequency="count"
    )
    stats_df = summary_df.select("stage", "minimum", "maximum", "median", "mean")
    return _count_rows_by_stage(stage_inputs_df, limits).join(stats_df, "stage", "left")


def _count_rows_by_stage(
    stage_inputs_df: DataFrame, limits: Sequence[Limit]
) -> DataFrame:
    conditions = {
        "rows_in": lit(True),
        "missing": isnull("value"),
        "outliers": isnotnull("value") & ~F.col("kept"),
        "rows_out": F.col("kept"),
    }
    totals = (
        F.sum(when(condition, F.col("count"))).alias(name)
        for name, condition in conditions.items()
    )
    stage_rows = [(stage, limit.column) for stage, limit in enumerate(limits, 1)]
    stages_df = small_frame(
        stage_inputs_df.sparkSession, stage_rows, "stage int, column_name string"
    )
    return stages_df.join(
        stage_inputs_df.groupBy("stage").agg(*totals), "stage", "left"
    ).fillna(0)


def _explode_by_stage(df: DataFrame, limits: Sequence[Limit]) -> DataFrame:
    """Explode each row into one row per stage it reaches, so that one pass covers all stages."""
    stage_structs, reaches_stage = [], lit(True)
    for stage, limit in enumerate(limits, 1):
        stage_struct = struct(
            lit(stage).alias("stage"),
            finite_or_null(col(limit.column).cast("double")).alias("value"),
            limit.holds.alias("kept"),
        )
        stage_structs.append(when(reaches_stage, stage_struct))
        reaches_stage &= limit.holds
    return df.select(inline(array(*stage_structs))).filter(F.col("stage").isNotNull())
