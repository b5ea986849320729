"""Hypothesis tests and goodness of fit for least-squares models. Undefined values are null."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabulyst.operators.linear.distributions import f_tail, t_critical, t_two_sided
from tabulyst.operators.linear.least_squares import LinearFit
from tabulyst.support.small import small_frame

# Smaller p-values are dominated by rounding error and are reported as 0.
MIN_P_VALUE = 1e-12

COEFFICIENT_SCHEMA = (
    "model string, term string, coefficient double, std_error double, t_value double, "
    "p_value double, ci_low double, ci_high double"
)
SUMMARY_SCHEMA = (
    "model string, n bigint, design_rank int, r_squared double, adjusted_r_squared double, "
    "f_value double, f_p_value double, log_likelihood double, aic double, bic double"
)


def coefficient_table(
    spark: SparkSession, fits: Mapping[str, LinearFit], confidence: float = 0.95
) -> DataFrame:
    """Return each coefficient's estimate, standard error, two-sided t test and confidence interval.

    Models with no residual degrees of freedom cannot be tested and are omitted.
    """
    rows = [
        (name, *row)
        for name, fit in fits.items()
        if fit.residual_df > 0
        for row in _coefficient_rows(fit, confidence)
    ]
    return small_frame(spark, rows, COEFFICIENT_SCHEMA)


def fit_summary(spark: SparkSession, fits: Mapping[str, LinearFit]) -> DataFrame:
    """Return the row count, rank, R-squared, overall F test and information criteria per model."""
    rows = [
        (
            name,
            fit.rows,
            fit.rank,
            fit.r_squared,
            _adjusted_r_squared(fit),
            *_f_test(fit),
            *_information_criteria(fit),
        )
        for name, fit in fits.items()
    ]
    return small_frame(spark, rows, SUMMARY_SCHEMA)


def _coefficient_rows(fit: LinearFit, confidence: float) -> Iterator[tuple]:
    std_errors = np.sqrt(fit.variances * fit.residual_squares / fit.residual_df)
    critical_value = t_critical(confidence, fit.residual_df)
    for term, estimate, std_error in zip(
        fit.term_names, fit.coefficients, std_errors, strict=True
    ):
        t_value = estimate / std_error if std_error else None
        p_value = (
            _truncate_p_value(t_two_sided(t_value, fit.residual_df))
            if std_error
            else None
        )
        margin = critical_value * std_error
        yield term, estimate, std_error, t_value, p_value, estimate - margin, estimate + margin


def _adjusted_r_squared(fit: LinearFit) -> float | None:
    if fit.r_squared is None or not fit.residual_df:
        return None
    return 1 - (1 - fit.r_squared) * (fit.rows - 1) / fit.residual_df


def _f_test(fit: LinearFit) -> tuple[float | None, float | None]:
    if fit.rank < 2 or not fit.residual_squares:
        return None, None
    model_mean_square = (fit.total_squares - fit.residual_squares) / (fit.rank - 1)
    f_value = model_mean_square / (fit.residual_squares / fit.residual_df)
    return f_value, _truncate_p_value(f_tail(f_value, fit.rank - 1, fit.residual_df))


def _information_criteria(
    fit: LinearFit,
) -> tuple[float | None, float | None, float | None]:
    if not fit.residual_squares:
        return None, None, None
    deviance = fit.rows * (math.log(2 * math.pi * fit.residual_squares / fit.rows) + 1)
    return (
        -deviance / 2,
        deviance + 2 * fit.rank,
        deviance + fit.rank * math.log(fit.rows),
    )


def _truncate_p_value(p_value: float) -> float:
    return p_value if p_value >= MIN_P_VALUE else 0.0
