"""Regression diagnostics for residual normality, autocorrelation and design matrix conditioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tabulyst.functions.numeric import is_finite
from tabulyst.operators.linear.distributions import omnibus_statistic
from tabulyst.operators.linear.least_squares import LinearFit
from tabulyst.operators.ordering import with_lag
from tabulyst.operators.table import wide_to_long
from tabulyst.support.small import collect_bounded, small_frame

SCHEMA = (
    "model string, n bigint, skewness double, kurtosis double, jarque_bera double, "
    "omnibus double, durbin_watson double, condition_number double"
)


def residual_diagnostics(
    df: DataFrame, fits: Mapping[str, LinearFit], order_by: str
) -> DataFrame:
    """Return one row of diagnostics per model, computed from its training rows.

    ``kurtosis`` is 3 for a normal distribution. ``durbin_watson`` compares consecutive residuals,
    ordered by the unique column ``order_by``. Residual statistics are null for an exact fit.
    """
    residual_columns = {name: fit.residual() for name, fit in fits.items()}
    residuals_df = wide_to_long(
        df, residual_columns, "model", "residual", keep=[order_by]
    )
    residual = col("residual")
    sum_squared_diffs = F.sum((residual - col("previous")) ** 2)
    moments_df = (
        with_lag(
            residuals_df.filter(is_finite(residual)), order_by, "residual", by=["model"]
        )
        .groupBy("model")
        .agg(
            F.skewness(residual).alias("skewness"),
            (F.kurtosis(residual) + 3).alias("kurtosis"),
            try_divide(sum_squared_diffs, F.sum(residual**2)).alias("durbin_watson"),
        )
    )
    moments_by_model = {
        row.model: row for row in collect_bounded(moments_df, len(fits), "models")
    }
    rows = [
        (
            name,
            fit.rows,
            *_residual_test_statistics(fit, moments_by_model.get(name)),
            fit.condition_number,
        )
        for name, fit in fits.items()
    ]
    return small_frame(df.sparkSession, rows, SCHEMA)


def _residual_test_statistics(fit: LinearFit, moments: Row | None) -> tuple:
    if not fit.residual_squares or moments.skewness is None:
        return (None,) * 5
    _, skewness, kurtosis, durbin_watson = moments
    jarque_bera = fit.rows / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = omnibus_statistic(fit.rows, skewness, kurtosis)
    return skewness, kurtosis, jarque_bera, omnibus, durbin_watson
