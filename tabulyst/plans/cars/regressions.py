"""Least squares regressions for used-car selling price and depreciation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulyst.operators.correlation import correlation_matrix
from tabulyst.operators.linear import (
    LinearModel,
    coefficient_table,
    fit_least_squares,
    fit_summary,
    residual_diagnostics,
)
from tabulyst.operators.outliers import trim_counts
from tabulyst.plans.cars.listings import (
    CATEGORY_LEVELS,
    OUTLIER_LIMITS,
    NUMERIC_COLUMNS,
    level_indicators,
    build_modelling_table,
    read_listings,
    read_trimmed_listings,
    trim_listings,
)
from tabulyst.sources.sinks import publish_tables

MODELS = {
    "price": LinearModel.on(
        "selling_price", ["model_year", "kms_driven", "present_price"]
    ),
    "loss": LinearModel.on("loss", ["model_year", "kms_driven"]),
}


def run_price_analysis(listings: DataFrame) -> dict[str, DataFrame]:
    """Trim derived listings and fit both models, with and without transmission and fuel terms."""
    spark = listings.sparkSession
    trimmed_df = trim_listings(listings)
    full_models = {
        f"{name}_full": _with_drivetrain_terms(model) for name, model in MODELS.items()
    }
    fits = fit_least_squares(trimmed_df, {**MODELS, **full_models})
    return {
        "coefficients": coefficient_table(spark, fits),
        "models": fit_summary(spark, fits),
        "listings": build_modelling_table(trimmed_df),
        "trimming": trim_counts(listings, OUTLIER_LIMITS),
        "correlations": correlation_matrix(trimmed_df, [*NUMERIC_COLUMNS, "loss"]),
    }


def car_price_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return coefficients and inference statistics for the four price and depreciation models.

    Publishes all tables from :func:`run_price_analysis`.
    """
    return publish_tables(
        run_price_analysis(read_listings(spark, data_dir)), output_dir
    )["coefficients"]


def car_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness of fit and overall significance of the price and depreciation models."""
    return fit_summary(
        spark, fit_least_squares(read_trimmed_listings(spark, data_dir), MODELS)
    )


def car_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report residual normality, serial correlation and design conditioning for each model."""
    trimmed_df = read_trimmed_listings(spark, data_dir)
    return residual_diagnostics(
        trimmed_df, fit_least_squares(trimmed_df, MODELS), "listing_id"
    )


def _with_drivetrain_terms(model: LinearModel) -> LinearModel:
    """Add transmission and fuel indicators with no reference level, so the design is collinear."""
    has_known_levels = col("transmission").isin(*CATEGORY_LEVELS["transmission"])
    has_known_levels &= col("fuel_type").isin(*CATEGORY_LEVELS["fuel_type"])
    terms = {**model.terms, **level_indicators("transmission", "fuel_type")}
    return LinearModel(model.response, terms, where=has_known_levels)
