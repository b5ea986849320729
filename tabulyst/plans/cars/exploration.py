"""Exploratory analysis of used-car prices and depreciation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulyst.operators.bins import histogram, pair_density
from tabulyst.operators.grouping import (
    breakdown_counts,
    breakdowns,
    count_and_means,
    dense_group_mean,
    pivot_mean,
)
from tabulyst.operators.profile import column_stats
from tabulyst.operators.quantiles import box_stats
from tabulyst.operators.table import ensure_groups, wide_to_long
from tabulyst.plans.cars.listings import (
    AGE_LABELS,
    MILEAGE_BANDS,
    CATEGORY_LEVELS,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    read_listings,
    read_trimmed_listings,
)

COUNT_GROUPINGS = (
    ("car_name",),
    ("fuel_type",),
    ("seller_type",),
    ("transmission",),
    ("age",),
    ("fuel_type", "transmission"),
    ("seller_type", "fuel_type"),
    ("seller_type", "transmission"),
    ("fuel_type", "transmission", "age"),
)
MEAN_GROUPINGS = (
    ("model_year",),
    ("transmission",),
    ("seller_type",),
    ("fuel_type",),
    ("age",),
    ("transmission", "age"),
    ("transmission", "age", "fuel_type"),
)


def car_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and proportions of all listings by single and nested categories."""
    return _rename_count_to_listings(
        breakdown_counts(read_listings(spark, data_dir), COUNT_GROUPINGS)
    )


def car_measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, median and mean of year, prices and mileage before trimming."""
    return column_stats(read_listings(spark, data_dir), NUMERIC_COLUMNS)


def car_measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of untrimmed year, prices and mileage to inspect their tails."""
    return _rename_count_to_listings(
        histogram(read_listings(spark, data_dir), NUMERIC_COLUMNS, bins=10)
    )


def car_trimmed_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of trimmed year, prices and mileage to show remaining outliers."""
    long_df = wide_to_long(read_trimmed_listings(spark, data_dir), NUMERIC_COLUMNS)
    return box_stats(long_df, "value", ["column_name"]).withColumnRenamed(
        "n", "listings"
    )


def car_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of year, prices and mileage for trimmed listings."""
    return _rename_count_to_listings(
        pair_density(read_trimmed_listings(spark, data_dir), NUMERIC_COLUMNS, bins=10)
    )


def car_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices and depreciation of trimmed listings by one to three categories."""
    aggregations = count_and_means([*PRICE_COLUMNS, "loss"])
    return _rename_count_to_listings(
        breakdowns(read_trimmed_listings(spark, data_dir), MEAN_GROUPINGS, aggregations)
    )


def car_loss_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean depreciation by category, age and mileage band, including empty groups."""
    factors = {"all": lit("all"), **{name: col(name) for name in CATEGORY_LEVELS}}
    dimensions = {"age": AGE_LABELS, "kms_band": MILEAGE_BANDS}
    long_df = wide_to_long(
        read_trimmed_listings(spark, data_dir),
        factors,
        "factor",
        "level",
        [*dimensions, "loss"],
    )
    long_df = ensure_groups(long_df, ["factor", "level"], [("all", "all")])
    return _rename_count_to_listings(
        dense_group_mean(long_df, ["factor", "level"], dimensions, ["loss"])
    )


def car_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean selling price by age, pivoted to one column per mileage band."""
    pivot_df = pivot_mean(
        read_trimmed_listings(spark, data_dir),
        ["age"],
        "kms_band",
        "selling_price",
        MILEAGE_BANDS,
    )
    return pivot_df.withColumnsRenamed(
        {band: f"kms_{band.replace('-', '_')}" for band in MILEAGE_BANDS}
    )


def _rename_count_to_listings(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("rows", "listings")
