"""Exploratory analysis and preprocessing of credit accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from tabulyst.operators.bins import histogram
from tabulyst.operators.correlation import correlate_with, correlation_matrix
from tabulyst.operators.features import Preprocessor, dummies
from tabulyst.operators.ordering import top_k_per_group
from tabulyst.operators.profile import describe_numeric
from tabulyst.operators.splits import assign_folds, class_balance, stratified_split
from tabulyst.operators.table import drop_incomplete_rows
from tabulyst.plans.credit.accounts import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    TARGET_COLUMN,
    FEATURES,
    DEMOGRAPHIC_COLUMNS,
    select_labelled_accounts,
    read_accounts,
)
from tabulyst.plans.credit.learners import SEED, TEST_FRACTION
from tabulyst.sources.sinks import publish_tables

HISTOGRAM_BINS = 50


def credit_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for each feature and the label."""
    return describe_numeric(read_accounts(spark, data_dir), [*FEATURES, TARGET_COLUMN])


def credit_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each feature and the label."""
    counts = histogram(
        read_accounts(spark, data_dir), [*FEATURES, TARGET_COLUMN], HISTOGRAM_BINS
    )
    return counts.withColumnRenamed("rows", "accounts")


def credit_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the features and the label."""
    return correlation_matrix(
        read_accounts(spark, data_dir), [*FEATURES, TARGET_COLUMN]
    )


def credit_default_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their correlation with payment default."""
    correlations = correlate_with(
        read_accounts(spark, data_dir), [TARGET_COLUMN], FEATURES
    )
    ranked = top_k_per_group(
        correlations, len(FEATURES), [desc("correlation"), "feature"], ["target"]
    )
    return ranked.select("place", "feature", "pairs", "correlation")


def credit_profile_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex, education and marriage as named 0/1 columns for each account."""
    return dummies(
        read_accounts(spark, data_dir).select("account_id", *DEMOGRAPHIC_COLUMNS),
        DEMOGRAPHIC_COLUMNS,
    )


def credit_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a one-hot encoded and scaled feature vector for each account with no missing features.

    The preprocessor is fitted on labelled accounts only. Publishes ``features`` and
    ``preprocessor``, which can be loaded with ``Preprocessor.from_frame``.
    """
    complete_accounts = drop_incomplete_rows(read_accounts(spark, data_dir), FEATURES)
    preprocessor = Preprocessor.fit(
        complete_accounts.dropna(subset=[TARGET_COLUMN]),
        CATEGORICAL_COLUMNS,
        NUMERIC_COLUMNS,
    )
    encoded = preprocessor.transform(
        complete_accounts.filter(lit(any(preprocessor.levels.values())))
    )
    tables = {
        "features": encoded.select(
            "account_id", col(TARGET_COLUMN).alias("label"), "features"
        ),
        "preprocessor": preprocessor.to_frame(spark),
    }
    return publish_tables(tables, output_dir)["features"]


def credit_stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a random 80/20 train/test split, stratified to preserve the default rate.

    Publishes the ``train`` and ``test`` accounts, and returns each account's split assignment.
    """
    accounts = select_labelled_accounts(read_accounts(spark, data_dir))
    dataset = stratified_split(accounts, "account_id", "label", TEST_FRACTION, SEED)
    splits = {
        split: dataset.filter(col("split") == split) for split in ("train", "test")
    }
    published = publish_tables(splits, output_dir)
    assignments = (
        published["train"]
        .union(published["test"])
        .select("account_id", "label", "split")
    )
    split_stats = class_balance(assignments, "label").withColumnRenamed(
        "rows", "split_rows"
    )
    # Safe to broadcast: the class balance table has one row per split.
    return assignments.join(broadcast(split_stats), "split").select(
        *assignments.columns, "split_rows", "negatives_per_positive"
    )


def credit_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled accounts to stratified folds for 5-fold and 10-fold cross-validation."""
    accounts = select_labelled_accounts(read_accounts(spark, data_dir)).select(
        "account_id", "label"
    )
    for num_folds in (5, 10):
        accounts = assign_folds(
            accounts, "account_id", num_folds, SEED, "label", f"fold_{num_folds}"
        )
    return accounts
