"""Regression models for explaining and predicting the claim amount."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulyst.operators import trees
from tabulyst.operators.bins import column_ranges
from tabulyst.operators.features import (
    MAX_LISTED_LEVELS,
    assemble_vector,
    category_levels,
    one_hot_columns,
    label_code,
    label_encode,
    min_max_scale,
    min_max_scaled,
)
from tabulyst.operators.linear import (
    LinearModel,
    coefficient_table,
    fit_least_squares,
    fit_summary,
)
from tabulyst.operators.metrics import regression_metrics
from tabulyst.operators.profile import null_counts
from tabulyst.operators.splits import train_test_split
from tabulyst.operators.table import drop_incomplete_rows, rows_with_nulls, wide_to_long
from tabulyst.plans.claims.columns import (
    AMOUNT_COLUMN,
    CATEGORICAL_COLUMNS,
    NUMERIC_FEATURES,
    SELECTED_CATEGORICAL_FEATURES,
    SELECTED_CATEGORY_LEVELS,
    SELECTED_NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
    read_claims,
)
from tabulyst.sources.sinks import publish_tables
from tabulyst.support.parallel import run_concurrently, checkpoint_if_small
from tabulyst.support.storage import checkpoint

TEST_FRACTION = 0.1
SEED = 42


def claim_label_encode_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode three columns in sorted level order, and min-max scale premium and income."""
    encoded_names = {
        "location_code": "location_index",
        "employment_status": "employment_index",
        "vehicle_class": "vehicle_index",
    }
    scaled_names = {"monthly_premium_auto": "premium_scaled", "income": "income_scaled"}
    encoded = label_encode(
        min_max_scale(read_claims(spark, data_dir), scaled_names), encoded_names
    )
    return encoded.select("claim_id", *encoded_names.values(), *scaled_names.values())


def claim_effect_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the amount on premium, income, location, employment and vehicle class.

    Returns each model's coefficients with their standard errors and p-values.
    """
    claims = drop_incomplete_rows(
        read_claims(spark, data_dir),
        [AMOUNT_COLUMN, *SELECTED_NUMERIC_FEATURES, *SELECTED_CATEGORICAL_FEATURES],
    )
    observed_levels = category_levels(
        claims, SELECTED_CATEGORICAL_FEATURES, MAX_LISTED_LEVELS
    )
    numeric_terms = _min_max_scale_columns(claims, SELECTED_NUMERIC_FEATURES)
    selected_levels = {
        name: [level for level in levels if level in observed_levels[name]]
        for name, levels in SELECTED_CATEGORY_LEVELS.items()
    }
    models = {
        "numeric": LinearModel(AMOUNT_COLUMN, numeric_terms),
        "all_levels": LinearModel(
            AMOUNT_COLUMN, numeric_terms, categories=observed_levels
        ),
        "selected": LinearModel(
            AMOUNT_COLUMN, {**numeric_terms, **one_hot_columns(selected_levels)}
        ),
    }
    fits = fit_least_squares(claims, models)
    residual_dof = (col("n") - col("design_rank")).alias("residual_df")
    return (
        coefficient_table(spark, fits)
        .join(fit_summary(spark, fits), "model")
        .select(
            "model",
            "term",
            "coefficient",
            "std_error",
            "p_value",
            residual_dof,
            "r_squared",
        )
    )


def run_claim_amount_analysis(claims: DataFrame) -> dict[str, DataFrame]:
    """Compare three linear model encodings and a regression tree on the same train/test split."""
    spark = claims.sparkSession
    required_columns = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    valid_claims = drop_incomplete_rows(claims, required_columns)
    levels = category_levels(valid_claims, CATEGORICAL_COLUMNS, MAX_LISTED_LEVELS)
    dataset = checkpoint_if_small(
        train_test_split(valid_claims, "claim_id", TEST_FRACTION, SEED)
    )

    scaled_features = _min_max_scale_columns(valid_claims, NUMERIC_FEATURES)
    numeric_terms = {name: scaled_features[name] for name in SELECTED_NUMERIC_FEATURES}
    encoded_terms = {
        name: label_code(name, levels[name]) for name in SELECTED_CATEGORICAL_FEATURES
    }
    models = {
        "codes": LinearModel(AMOUNT_COLUMN, {**numeric_terms, **encoded_terms}),
        "dummies": LinearModel(
            AMOUNT_COLUMN,
            {**numeric_terms, **one_hot_columns(SELECTED_CATEGORY_LEVELS)},
        ),
        "full": LinearModel(AMOUNT_COLUMN, scaled_features, categories=levels),
    }
    dataset = dataset.withColumn(
        "features", assemble_vector(models["dummies"].terms.values())
    )
    train = dataset.filter(col("split") == "train")
    task = trees.Task("claim_id", "features", AMOUNT_COLUMN, classes=0)
    fits, tree = run_concurrently(
        spark,
        [
            partial(fit_least_squares, train, models),
            partial(trees.fit, train, task, trees.decision_tree("variance")),
        ],
    )

    prediction_exprs = {name: fit.prediction() for name, fit in fits.items()}
    prediction_exprs["tree"] = col("prediction")
    predictions = checkpoint(
        tree.transform(dataset).select(
            "claim_id",
            "split",
            col(AMOUNT_COLUMN).alias("actual"),
            *(
                expr.alias(f"{name}_prediction")
                for name, expr in prediction_exprs.items()
            ),
        )
    )
    prediction_columns = {name: col(f"{name}_prediction") for name in prediction_exprs}
    test_predictions = predictions.filter(col("split") == "test")
    test_predictions = wide_to_long(
        test_predictions, prediction_columns, "model", "prediction", keep=["actual"]
    )
    return {
        "predictions": predictions,
        "test_metrics": regression_metrics(
            test_predictions, "actual", "prediction", by=["model"]
        ),
        "coefficients": coefficient_table(spark, fits),
        "missing_values": null_counts(claims),
        "left_out": rows_with_nulls(claims, required_columns),
    }


def claim_amount_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each claim's amount with three linear models and a regression tree.

    The linear models use label encoding, selected one-hot columns and all features, respectively.
    Publishes all tables from :func:`run_claim_amount_analysis`.
    """
    return publish_tables(
        run_claim_amount_analysis(read_claims(spark, data_dir)), output_dir
    )["predictions"]


def _min_max_scale_columns(
    claims: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    return {
        name: min_max_scaled(name, bounds)
        for name, bounds in column_ranges(claims, columns).items()
    }
