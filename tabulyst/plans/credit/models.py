"""Individual default risk models: decision rules, feature importances and scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulyst.operators import trees
from tabulyst.operators.metrics import binary_metrics
from tabulyst.operators.splits import train_test_split
from tabulyst.operators.table import union_by_name
from tabulyst.plans.credit.accounts import read_valid_accounts
from tabulyst.plans.credit.learners import (
    BEST_FIRST_FOREST,
    ENSEMBLES,
    DECISION_TREES,
    SEED,
    TASK,
    TEST_FRACTION,
)
from tabulyst.sources.sinks import publish_tables
from tabulyst.support.parallel import run_concurrently
from tabulyst.support.storage import checkpoint


def credit_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit depth-5 entropy and Gini trees and return their nodes for rule inspection."""
    training_set = trees.TrainingSet.prepare(read_valid_accounts(spark, data_dir), TASK)
    models = run_concurrently(
        spark,
        [
            partial(trees.fit_on, training_set, learner)
            for learner in DECISION_TREES.values()
        ],
    )
    node_tables = (
        trees.tree_nodes(spark, model).select(
            lit(criterion).alias("criterion"),
            "node",
            "depth",
            "feature",
            "threshold",
            col("rows").alias("accounts"),
            col("class_rows")[1].alias("defaults"),
            "impurity",
        )
        for criterion, model in zip(DECISION_TREES, models, strict=True)
    )
    return union_by_name(*node_tables)


def credit_best_first_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a random forest grown best-first, up to 16 leaves per tree, and return its nodes.

    Publishes ``nodes``, per-account ``scores``, and the training metrics as ``fit``.
    """
    accounts = read_valid_accounts(spark, data_dir)
    model = trees.fit(accounts, TASK, BEST_FIRST_FOREST)
    nodes = trees.forest_nodes(model, accounts).select(
        "tree",
        "node",
        "split_order",
        "feature",
        "threshold",
        col("rows").alias("draws"),
        col("class_rows")[1].alias("default_draws"),
        col("reaching").alias("accounts"),
    )
    scores = checkpoint(
        model.transform(accounts).select("account_id", "label", "score", "prediction")
    )
    tables = {
        "nodes": nodes,
        "scores": scores,
        "fit": binary_metrics(scores, "label", "prediction"),
    }
    return publish_tables(tables, output_dir)["nodes"]


def credit_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in a depth-5 entropy tree."""
    model = trees.fit(
        read_valid_accounts(spark, data_dir), TASK, DECISION_TREES["entropy"]
    )
    return trees.feature_importance(spark, model)


def credit_adaboost_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score default risk with an AdaBoost ensemble of decision trees."""
    return train_and_score_accounts(
        read_valid_accounts(spark, data_dir), ENSEMBLES["adaboost"]
    )


def credit_extra_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score default risk with extremely randomised trees."""
    return train_and_score_accounts(
        read_valid_accounts(spark, data_dir), ENSEMBLES["extra_trees"]
    )


def credit_gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score default risk with gradient-boosted trees."""
    return train_and_score_accounts(
        read_valid_accounts(spark, data_dir), ENSEMBLES["gradient_boosting"]
    )


def train_and_score_accounts(accounts: DataFrame, learner: trees.Learner) -> DataFrame:
    """Train on a random 80% of the valid accounts, then score both the train and test splits."""
    dataset = train_test_split(accounts, "account_id", TEST_FRACTION, SEED)
    model = trees.fit(dataset.filter(col("split") == "train"), TASK, learner)
    predicted = col("prediction").alias("predicted")
    return model.transform(dataset).select(
        "account_id", "split", "label", "score", predicted
    )
