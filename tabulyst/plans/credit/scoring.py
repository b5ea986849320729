"""Training, persistence and streaming inference for the default risk model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulyst.operators.mllib import fit_estimator, score_binary
from tabulyst.operators.table import union_by_name
from tabulyst.plans.credit.accounts import (
    ACCOUNT_SCHEMA,
    FEATURES,
    TABLE,
    read_accounts,
    select_valid_accounts,
)
from tabulyst.plans.credit.learners import ENSEMBLE_TREES, SEED, SMALL_FOREST_DEPTH
from tabulyst.sources.sinks import get_latest_run, new_run
from tabulyst.sources.tables import table_path
from tabulyst.streaming import append_stream, replay
from tabulyst.support.small import small_frame
from tabulyst.support.storage import new_output_path

SCORE_SCHEMA = "account_id bigint, scored boolean, score double, predicted int"


def save_default_model(accounts: DataFrame, model_path: str) -> PipelineModel:
    """Train a small random forest on the valid accounts and save it to a new path."""
    forest = RandomForestClassifier(
        numTrees=ENSEMBLE_TREES, maxDepth=SMALL_FOREST_DEPTH, seed=SEED
    )
    model = fit_estimator(
        select_valid_accounts(accounts), "account_id", FEATURES, "label", forest
    )
    model.save(model_path)
    return model


def score_account_stream(
    accounts: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score streaming accounts with the saved model and append to the table in ``output_path``."""
    scores = score_binary(accounts, PipelineModel.load(model_path), keep=["account_id"])
    return append_stream(
        scores.withColumnRenamed("prediction", "predicted"), output_path
    )


def credit_stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then score all stored accounts, labelled or not, as a stream.

    Rerunning with the same ``output_dir`` resumes with the saved model. If there is no saved model
    and no training data, returns all accounts with ``scored`` set to false and writes nothing.
    """
    accounts = read_accounts(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "scoring")
    model_dir = f"{output_path}/model"
    if get_latest_run(spark, model_dir) is None:
        if select_valid_accounts(accounts).isEmpty():
            unscored = accounts.select("account_id", lit(False).alias("scored"))
            return union_by_name(small_frame(spark, [], SCORE_SCHEMA), unscored)
        with new_run(spark, model_dir) as model_path:
            save_default_model(accounts, model_path)
    account_stream = replay(
        spark, table_path(data_dir, TABLE), ACCOUNT_SCHEMA, output_path
    )
    return score_account_stream(
        account_stream, get_latest_run(spark, model_dir), output_path
    )
