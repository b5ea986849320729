"""Profile the claims data and identify predictors of the claim amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from tabulyst.functions.text import sanitize_feature_name
from tabulyst.operators.correlation import (
    correlate_levels,
    correlate_with,
    correlation_matrix,
)
from tabulyst.operators.grouping import with_share
from tabulyst.operators.ordering import extremes
from tabulyst.operators.profile import (
    column_info,
    describe_categorical,
    describe_numeric,
)
from tabulyst.operators.quantiles import QUARTILES, box_stats, group_median
from tabulyst.operators.table import union_by_name, rows_with_nulls, wide_to_long
from tabulyst.plans.claims.columns import (
    AMOUNT_COLUMN,
    CATEGORICAL_COLUMNS,
    SELECTED_CATEGORICAL_FEATURES,
    NUMERIC_COLUMNS,
    read_claims,
)
from tabulyst.support.storage import checkpoint

BOX_PLOT_COLUMNS = ("state_name", "coverage", *SELECTED_CATEGORICAL_FEATURES)
SCREENING_TOP_K = 10
# Correlations that agree to this many decimals are tied.
TIE_DECIMALS = 12


def claim_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the claims table."""
    return column_info(read_claims(spark, data_dir))


def claim_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims excluded from modelling because a categorical or numeric value is missing."""
    return rows_with_nulls(
        read_claims(spark, data_dir), [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    )


def claim_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each numeric column."""
    return describe_numeric(read_claims(spark, data_dir), NUMERIC_COLUMNS)


def claim_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column."""
    return describe_categorical(
        read_claims(spark, data_dir), ["customer_code", *CATEGORICAL_COLUMNS]
    )


def claim_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns to identify redundant features."""
    return correlation_matrix(read_claims(spark, data_dir), NUMERIC_COLUMNS)


def claim_level_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median claim amount for each level of all 15 categorical columns."""
    long_df = wide_to_long(
        read_claims(spark, data_dir),
        CATEGORICAL_COLUMNS,
        "factor",
        "level",
        keep=[AMOUNT_COLUMN],
    )
    return group_median(
        long_df.dropna(subset=["level"]), ["factor", "level"], AMOUNT_COLUMN
    )


def claim_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim share, mean amount and box plot statistics per ``BOX_PLOT_COLUMNS`` level."""
    claims = read_claims(spark, data_dir)
    long_df = wide_to_long(
        claims, BOX_PLOT_COLUMNS, "factor", "level", keep=[AMOUNT_COLUMN]
    )
    stats_df = checkpoint(
        box_stats(long_df.dropna(subset=["level"]), AMOUNT_COLUMN, ["factor", "level"])
    )
    shares_df = with_share(
        stats_df.withColumnRenamed("n", "claims"), "claims", ["factor"]
    )
    stat_columns = ["mean", *QUARTILES, "whisker_low", "whisker_high", "outliers"]
    return shares_df.select("factor", "level", "claims", "share", *stat_columns)


def claim_driver_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten numeric columns or levels by correlation with the amount."""
    claims = read_claims(spark, data_dir)
    level_name = sanitize_feature_name(concat_ws("_", "column_name", "level")).alias(
        "feature"
    )
    correlations_df = union_by_name(
        correlate_with(claims, [AMOUNT_COLUMN], NUMERIC_COLUMNS).select(
            "feature", "correlation"
        ),
        correlate_levels(claims, AMOUNT_COLUMN, CATEGORICAL_COLUMNS).select(
            level_name, "correlation"
        ),
    )
    rounded_correlation = F.round("correlation", TIE_DECIMALS)
    ranked_df = extremes(
        checkpoint(correlations_df).dropna(),
        SCREENING_TOP_K,
        rounded_correlation,
        ties=["feature"],
    )
    return ranked_df.select("side", "place", "feature", "correlation")
