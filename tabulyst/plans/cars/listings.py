"""Read used-car listings, remove outliers and build the modelling table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulyst.functions.categories import cut, indicator, label_when
from tabulyst.functions.numeric import relative_loss, scale_and_truncate
from tabulyst.operators.outliers import (
    Limit,
    first_violated_limit,
    trim_audit,
    trim_outliers,
    whisker_limits,
)
from tabulyst.operators.table import cast_columns
from tabulyst.sources.tables import read_table

PRICE_COLUMNS = ("selling_price", "present_price")
# Prices are listed in thousands.
PRICE_UNIT = 1000
FIRST_NEW_YEAR = 2013
AGE_LABELS = ("Old", "New")
# Outlier thresholds, in the order they are applied.
OUTLIER_LIMITS = (
    Limit("model_year", low=2006),
    Limit("selling_price", high=14_000),
    Limit("present_price", high=21_000),
    Limit("kms_driven", high=90_000),
)
NUMERIC_COLUMNS = tuple(limit.column for limit in OUTLIER_LIMITS)
MILEAGE_BAND_EDGES = (0, 20_000, 40_000, 60_000, 80_000)
MILEAGE_BANDS = tuple(f"{low}-{high}" for low, high in pairwise(MILEAGE_BAND_EDGES))
# Known levels of each categorical column.
CATEGORY_LEVELS = {
    "fuel_type": ("CNG", "Diesel", "Petrol"),
    "transmission": ("Automatic", "Manual"),
    "seller_type": ("Dealer", "Individual"),
}


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``used_cars`` table and apply :func:`with_derived_columns`."""
    return with_derived_columns(read_table(spark, data_dir, "used_cars"))


def read_trimmed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings that fall within the fixed outlier limits."""
    return trim_listings(read_listings(spark, data_dir))


def with_derived_columns(listings: DataFrame) -> DataFrame:
    """Convert prices to whole currency units and add ``age``, ``loss`` and ``kms_band``."""
    rescaled_df = listings.withColumns(
        {name: scale_and_truncate(name, PRICE_UNIT) for name in PRICE_COLUMNS}
    )
    return rescaled_df.withColumns(
        {
            "age": label_when(col("model_year") < FIRST_NEW_YEAR, *AGE_LABELS),
            "loss": relative_loss("present_price", "selling_price"),
            "kms_band": cut("kms_driven", MILEAGE_BAND_EDGES, MILEAGE_BANDS),
        }
    )


def trim_listings(listings: DataFrame) -> DataFrame:
    """Drop rows with outliers or missing numeric values from listings with derived columns."""
    return cast_columns(
        trim_outliers(listings, OUTLIER_LIMITS), dict.fromkeys(PRICE_COLUMNS, "bigint")
    )


def level_indicators(*columns: str) -> dict[str, Column]:
    """Return a one-hot expression for each known level of the columns, keyed by level."""
    return {
        level: indicator(name, level)
        for name in columns
        for level in CATEGORY_LEVELS[name]
    }


def build_modelling_table(trimmed_df: DataFrame) -> DataFrame:
    """Select the numeric, derived and one-hot encoded columns of trimmed listings."""
    indicators = (
        expr.alias(level.lower())
        for level, expr in level_indicators(*CATEGORY_LEVELS).items()
    )
    return trimmed_df.select(
        "listing_id", *NUMERIC_COLUMNS, "age", "loss", "kms_band", *indicators
    )


def car_listings_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table: rescale prices, derive features, drop outliers, one-hot encode."""
    return build_modelling_table(read_trimmed_listings(spark, data_dir))


def car_trim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each fixed outlier limit removes, with its column's pre-trim statistics."""
    return trim_audit(read_listings(spark, data_dir), OUTLIER_LIMITS)


def car_whisker_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's first outlier column under successive box plot whisker limits."""
    listings = read_listings(spark, data_dir)
    dropped_by = first_violated_limit(whisker_limits(listings, NUMERIC_COLUMNS))
    return listings.select("listing_id", dropped_by.alias("dropped_by"))
