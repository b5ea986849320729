"""Predict diamond prices from size and grade features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabulyst.functions.numeric import within_tolerance
from tabulyst.operators.linear import LinearModel, fit_elastic_net, fit_least_squares
from tabulyst.operators.metrics import regression_metrics
from tabulyst.operators.splits import random_split, split_sizes
from tabulyst.operators.table import (
    union_by_name,
    drop_incomplete_rows,
    rows_with_nulls,
    wide_to_long,
)
from tabulyst.operators.trees import Task, feature_importance, random_forest
from tabulyst.operators.tuning import cross_validate, grid
from tabulyst.plans.diamonds.cells import (
    FEATURES,
    read_raw_diamonds,
    materialize_numeric,
)
from tabulyst.sources.sinks import publish_tables
from tabulyst.support.small import small_frame
from tabulyst.support.storage import checkpoint

LINEAR_MODEL = LinearModel.on("price", FEATURES)
TASK = Task("diamond_id", FEATURES, "price", classes=0)
SEED = 42
FOREST = random_forest(20, "variance", seed=SEED)
DEPTHS = (5, 10)
TREE_COUNTS = (20, 60)
FOLDS = 3
SPLIT_WEIGHTS = {"train": 0.7, "test": 0.3}
# Maximum absolute error for a price prediction to count as accurate.
TOLERANCE = 200
PENALTY_PERCENTS = (0, 1, 10)


def run_price_analysis(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Parse and split the data, then compare a linear model with a depth-tuned random forest."""
    diamonds = materialize_numeric(raw_df)
    split_df = random_split(
        drop_incomplete_rows(diamonds), "diamond_id", SPLIT_WEIGHTS, SEED
    )
    train_df = split_df.filter(col("split") == "train")
    linear_fit = fit_least_squares(train_df, {"linear": LINEAR_MODEL})["linear"]
    cv_result = cross_validate(
        train_df, TASK, grid(FOREST, max_depth=DEPTHS), FOLDS, SEED
    )

    prediction_exprs = {"linear": linear_fit.prediction(), "forest": col("prediction")}
    prediction_columns = {name: col(f"{name}_prediction") for name in prediction_exprs}
    aliased_predictions = (
        expr.alias(f"{name}_prediction") for name, expr in prediction_exprs.items()
    )
    scored_df = cv_result.model.transform(split_df).select(
        "diamond_id", "split", "price", *aliased_predictions
    )
    tolerance_flags = (
        within_tolerance(prediction, "price", TOLERANCE).alias(f"{name}_within")
        for name, prediction in prediction_columns.items()
    )
    predictions = checkpoint(scored_df.select("*", *tolerance_flags))
    test_df = predictions.filter(col("split") == "test")
    test_df = wide_to_long(
        test_df, prediction_columns, "model", "prediction", keep=["price"]
    )
    incomplete_by_stage = (
        rows_with_nulls(df).select(lit(stage).alias("stage"), "diamond_id")
        for stage, df in (("before conversion", raw_df), ("after conversion", diamonds))
    )
    return {
        "predictions": predictions,
        "test_metrics": regression_metrics(
            test_df, "price", "prediction", ["model"], TOLERANCE
        ),
        "forest_depths": cv_result.scores.select(
            "max_depth", "validation_score", "is_best"
        ),
        "split_sizes": split_sizes(predictions),
        "rows_with_nulls": union_by_name(*incomplete_by_stage),
    }


def diamond_price_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict diamond prices from the raw data with a linear model and a tuned random forest.

    Publishes all tables returned by :func:`run_price_analysis`.
    """
    return publish_tables(
        run_price_analysis(read_raw_diamonds(spark, data_dir)), output_dir
    )["predictions"]


def diamond_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the linear model's rounded price predictions.

    Includes the fraction of predictions within ``TOLERANCE`` of the actual price.
    """
    diamonds = _read_valid_diamonds(spark, data_dir)
    fit = fit_least_squares(diamonds, {"linear": LINEAR_MODEL})["linear"]
    predictions = diamonds.select(
        "price", F.round(fit.prediction()).alias("prediction")
    )
    return regression_metrics(predictions, "price", "prediction", tolerance=TOLERANCE)


def diamond_forest_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search the random forest's depth and tree count using cross-validated RMSE.

    Publishes the ``scores`` and the ``feature_importance`` of the refitted best model.
    """
    candidates = grid(FOREST, max_depth=DEPTHS, trees=TREE_COUNTS)
    cv_result = cross_validate(
        _read_valid_diamonds(spark, data_dir), TASK, candidates, FOLDS, SEED
    )
    scores = cv_result.scores.select(
        "max_depth",
        "trees",
        col("rows").alias("n"),
        col("fold_scores").alias("fold_rmses"),
        col("validation_score").alias("mean_rmse"),
        "is_best",
    )
    tables = {
        "scores": scores,
        "feature_importance": feature_importance(spark, cv_result.model),
    }
    return publish_tables(tables, output_dir)["scores"]


def diamond_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised elastic net coefficients (L1 ratio 0.5) at three penalty strengths."""
    strengths = [percent / 100 for percent in PENALTY_PERCENTS]
    fits = fit_elastic_net(
        _read_valid_diamonds(spark, data_dir), LINEAR_MODEL, strengths, l1_ratio=0.5
    )
    rows = [
        (round(100 * fit.strength), fit.coefficients, fit.objective) for fit in fits
    ]
    schema = "strength_percent int, coefficients array<double>, objective double"
    return small_frame(spark, rows, schema)


def _read_valid_diamonds(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(materialize_numeric(read_raw_diamonds(spark, data_dir)))
