"""Evaluation of rule-based default risk scores, used as baselines for the trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tabulyst.operators.metrics import (
    compare_models,
    confusion_matrix,
    roc_pr_curves,
    threshold_sweep,
)
from tabulyst.operators.table import drop_incomplete_rows, ensure_groups, wide_to_long
from tabulyst.plans.credit.accounts import (
    STATUS_COLUMNS,
    select_labelled_accounts,
    read_accounts,
)
from tabulyst.plans.credit.learners import THRESHOLDS


def rule_scores(accounts: DataFrame) -> DataFrame:
    """Return the ``label`` and rule-based ``score`` for each account and ``model``.

    The models are credit utilisation, the fraction of delinquent months, and current delinquency.
    """
    score_exprs = {
        "utilisation": try_divide("bill_amt1", "limit_bal"),
        "late_share": sum((col(status) > 0).cast("int") for status in STATUS_COLUMNS)
        / len(STATUS_COLUMNS),
        "late_now": (col("pay_0") > 0).cast("double"),
    }
    valid_accounts = drop_incomplete_rows(
        select_labelled_accounts(accounts), ["bill_amt1", *STATUS_COLUMNS]
    ).filter("limit_bal > 0")
    return ensure_groups(
        wide_to_long(valid_accounts, score_exprs, "model", "score", keep=["label"]),
        ["model"],
        zip(score_exprs),
    )


def credit_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves, with one point per distinct score."""
    return roc_pr_curves(
        rule_scores(read_accounts(spark, data_dir)), "label", "score", ["model"]
    )


def credit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall, precision and F1 at each decision threshold."""
    scored = rule_scores(read_accounts(spark, data_dir))
    threshold_percent = (
        F.round(100 * col("threshold")).cast("int").alias("threshold_percent")
    )
    return threshold_sweep(scored, "label", "score", THRESHOLDS, ["model"]).select(
        "model",
        threshold_percent,
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "recall",
        "precision",
        "f1",
    )


def credit_scorecard_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecards by accuracy, precision, recall, F1 and exact AUC."""
    metrics = compare_models(
        rule_scores(read_accounts(spark, data_dir)), "label", "score"
    )
    return metrics.drop("tp", "fp", "fn", "tn").withColumnRenamed("rows", "accounts")


def credit_scorecard_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorecard's confusion matrix, treating scores above 0.5 as positive.

    Includes both raw counts and proportions normalised by true class.
    """
    scored = rule_scores(read_accounts(spark, data_dir))
    prediction = (col("score") > 0.5).cast("int")
    matrix = confusion_matrix(scored, "label", prediction, [0, 1], ["model"])
    return matrix.withColumnRenamed("rows", "accounts")
