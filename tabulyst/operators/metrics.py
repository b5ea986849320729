"""Exact evaluation metrics computed from plain label, prediction and score columns.

Use ``by`` to evaluate many models or splits in one pass. Rows with a null label, prediction or
score are excluded from the metrics, but their group still appears in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import ratio_or_zero, within_tolerance
from tabulyst.operators.grouping import complete_grid, crosstab
from tabulyst.operators.joins import join_lookup
from tabulyst.operators.ordering import running_totals


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for binary or multiclass accuracy."""
    return avg((col(label) == col(prediction)).cast("int"))


def mean_squared_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean squared error."""
    error = col(prediction).cast("double") - col(label)
    return avg(error * error)


def root_mean_squared_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(mean_squared_error(label, prediction))


def tolerance_rate(
    label: ColumnOrName, prediction: ColumnOrName, tolerance: float
) -> Column:
    """Return an aggregate expression for the percentage of predictions within ``tolerance``.

    Predictions are rounded before being compared with the label.
    """
    return 100 * avg(within_tolerance(prediction, label, tolerance))


def regression_metrics(
    df: DataFrame,
    label: ColumnOrName,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    tolerance: float | None = None,
) -> DataFrame:
    """Compute ``n``, ``mse``, ``mae``, ``rmse``, ``r_squared`` and ``explained_variance``.

    ``explained_variance`` is the mean squared deviation of the predictions from the mean label.
    If ``tolerance`` is given, :func:`tolerance_rate` is added as ``within_percent``.
    """
    actual = when(col(prediction).isNotNull(), col(label).cast("double"))
    predicted = when(col(label).isNotNull(), col(prediction).cast("double"))
    mse = mean_squared_error(actual, predicted)
    has_label_variance = F.min(actual) < F.max(actual)
    metrics = [
        count(actual).alias("n"),
        mse.alias("mse"),
        avg(F.abs(predicted - actual)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(has_label_variance, 1 - try_divide(mse, var_pop(actual))).alias(
            "r_squared"
        ),
        (var_pop(predicted) + avg(predicted - actual) ** 2).alias("explained_variance"),
    ]
    if tolerance is not None:
        metrics.append(
            tolerance_rate(actual, predicted, tolerance).alias("within_percent")
        )
    return df.groupBy(*by).agg(*metrics)


def binary_metrics(
    df: DataFrame, label: str, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1.

    Label 1 is the positive class. Undefined metrics are reported as 0.
    """
    confusion_counts = _confusion_counts(
        col(prediction) == 1, *_class_indicators(label)
    )
    return df.groupBy(*by).agg(*confusion_counts).withColumns(_classification_metrics())


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: str,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`binary_metrics` per ``threshold``; scores strictly above it predict 1."""
    points = (
        struct(
            lit(threshold).alias("threshold"),
            *_confusion_counts(col(score) > threshold, *_class_indicators(label)),
        )
        for threshold in thresholds
    )
    counts_df = df.groupBy(*by).agg(array(*points).alias("points"))
    return counts_df.select(*by, inline("points")).withColumns(
        _classification_metrics()
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: ColumnOrName,
    classes: Sequence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``rows`` per ``true_label`` and ``predicted_label``.

    ``share`` is the count normalised by the total for the true label.
    """
    axes = {"true_label": classes, "predicted_label": classes}
    pairs_df = df.select(
        *by, col(label).alias("true_label"), col(prediction).alias("predicted_label")
    )
    counts_df = complete_grid(
        crosstab(pairs_df, *pairs_df.columns), by, axes, counts=["rows"]
    )
    # Each window partition holds only one row per class.
    true_label_total = F.sum("rows").over(Window.partitionBy(*by, "true_label"))
    return counts_df.withColumn("share", try_divide("rows", true_label_total))


def roc_pr_curves(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score.

    ``tp`` and ``fp`` count the rows that score at least ``threshold``; ``tpr`` is also the recall.
    ``nearest_zero`` flags the threshold closest to zero, choosing the lower one on a tie.
    """
    cumulative_df = _cumulative_counts_by_score(
        df.dropna(subset=[label, score]), label, score, by
    )
    cumulative_df = cumulative_df.withColumn("_group", struct(lit(True), *by))
    nearest_threshold = F.min(struct(F.abs("threshold"), "threshold"))[
        "threshold"
    ].alias("_nearest")
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return join_lookup(
        cumulative_df,
        cumulative_df.groupBy("_group").agg(nearest_threshold),
        ["_group"],
    ).select(
        *by,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_positives").alias("tpr"),
        try_divide(fp, "total_negatives").alias("fpr"),
        try_divide(tp, tp + fp).alias("precision"),
        (F.col("threshold") == F.col("_nearest")).alias("nearest_zero"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC ``auc`` without binning. Tied positive-negative pairs count as 0.5."""
    return (
        _cumulative_counts_by_score(df, label, score, by)
        .groupBy(*by)
        .agg(_auc().alias("auc"))
    )


def compare_models(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = ("model",),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ``rows``, :func:`binary_metrics` and ``auc`` per model.

    Scores above ``threshold`` predict 1. ``label_auc`` is the AUC of these 0/1 predictions and is
    not comparable with the score-based ``auc``.
    """
    confusion_counts = _confusion_counts(
        F.col("threshold") > threshold, F.col("positives"), F.col("negatives")
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    label_auc = (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    counts_df = (
        _cumulative_counts_by_score(df, label, score, by)
        .groupBy(*by)
        .agg(*confusion_counts, _auc().alias("auc"))
    )
    metrics = (metric.alias(name) for name, metric in _classification_metrics().items())
    num_rows = (tp + fp + fn + tn).alias("rows")
    return counts_df.select(
        *by, num_rows, tp, fp, fn, tn, *metrics, "auc", label_auc.alias("label_auc")
    )


def _class_indicators(label: str) -> tuple[Column, Column]:
    return (col(label) == 1).cast("int"), (col(label) == 0).cast("int")


def _total(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def _confusion_counts(
    predicted_positive: Column, positives: Column, negatives: Column
) -> list[Column]:
    return [
        _total(predicted_positive, positives).alias("tp"),
        _total(predicted_positive, negatives).alias("fp"),
        _total(~predicted_positive, positives).alias("fn"),
        _total(~predicted_positive, negatives).alias("tn"),
    ]


def _classification_metrics() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _cumulative_counts_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    positives, negatives = (
        _total(col(score).isNotNull(), indicator)
        for indicator in _class_indicators(label)
    )
    counts_df = df.groupBy(*by, col(score).alias("threshold")).agg(
        positives.alias("positives"), negatives.alias("negatives")
    )
    sum_columns = {"positives": "positives", "negatives": "negatives"}
    return running_totals(counts_df, [desc("threshold")], sum_columns, by)


def _auc() -> Column:
    positives_above = F.col("running_positives") - F.col("positives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(F.col("negatives") * positives_above), num_pairs)
