"""MLlib estimators on plain feature columns.

For one model of modest depth, MLlib is the simplest choice: its pipelines can be saved, and they
score inside the JVM, including in streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, when

from tabulyst.functions.columns import col
from tabulyst.operators.table import is_complete_row
from tabulyst.support.parallel import get_shuffle_partitions
from tabulyst.support.storage import checkpoint


def fit_estimator(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    estimator: Estimator,
) -> PipelineModel:
    """Fit a pipeline that assembles the features and applies the estimator.

    MLlib samples by partition, so rows are repartitioned and sorted by id for a reproducible fit.
    """
    train_df = df.select(id_column, *features, label)
    partitioned_df = train_df.repartition(
        get_shuffle_partitions(df.sparkSession), id_column
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=estimator.getFeaturesCol()
    )
    pipeline = Pipeline(stages=[assembler, estimator.copy({estimator.labelCol: label})])
    return pipeline.fit(checkpoint(partitioned_df.sortWithinPartitions(id_column)))


def score_binary(df: DataFrame, model: PipelineModel, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with ``scored``, the ``score`` of label 1, and ``prediction``.

    Rows with a missing feature are retained, with ``scored`` false and a null score and prediction.
    """
    features = model.stages[0].getInputCols()
    filled_cols = {
        name: when(F.col("scored"), col(name)).otherwise(0) for name in features
    }
    input_df = df.withColumn("scored", is_complete_row(df, features)).withColumns(
        filled_cols
    )
    # A model trained only on label 0 returns a probability vector of length 1.
    probability = coalesce(get(vector_to_array(F.col("probability")), 1), lit(0.0))
    score = when(F.col("scored"), probability)
    return model.transform(input_df).select(
        *keep,
        "scored",
        score.alias("score"),
        (score > 0.5).cast("int").alias("prediction"),
    )
