"""Elastic net regression. Correlations are computed in one pass and reused for every penalty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tabulyst.operators.linear.least_squares import LinearModel
from tabulyst.operators.moments import vector_moments

MAX_ITERATIONS = 50_000
STEP_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class ElasticNetFit:
    """A fitted elastic net for one penalty strength.

    ``coefficients`` and ``objective`` are in standardised units, ``prediction`` in original units.
    """

    strength: float
    coefficients: np.ndarray
    objective: float
    prediction: Column


def fit_elastic_net(
    df: DataFrame, model: LinearModel, strengths: Sequence[float], l1_ratio: float
) -> list[ElasticNetFit]:
    """Return one fit per penalty strength, or an empty list if the model has no training rows.

    With response and terms standardised, each fit minimises half the mean squared error plus
    ``strength * (l1_ratio * sum(|b|) + (1 - l1_ratio) / 2 * sum(b^2))``.
    """
    [(num_rows, mean, scatter)] = vector_moments(
        df, [model.observation()], [len(model.terms) + 1]
    )
    if not num_rows:
        return []
    stddev = np.sqrt(np.diag(scatter) / num_rows)
    scale = np.where(stddev > 0, stddev, 1)
    correlation = scatter / num_rows / np.outer(scale, scale)
    xx = correlation[:-1, :-1]
    xy = correlation[:-1, -1]
    yy = correlation[-1, -1]

    fits = []
    for strength in strengths:
        l1_penalty = strength * l1_ratio
        l2_penalty = strength * (1 - l1_ratio)
        b = _coordinate_descent(xx + l2_penalty * np.eye(len(xy)), xy, l1_penalty)
        loss = max(yy - 2 * b @ xy + b @ xx @ b, 0) / 2
        objective = float(loss + l1_penalty * np.abs(b).sum() + l2_penalty / 2 * b @ b)
        slopes = b * stddev[-1] / scale[:-1]
        prediction = model.combination(mean[-1] - slopes @ mean[:-1], slopes)
        fits.append(ElasticNetFit(strength, b, objective, prediction))
    return fits


def _coordinate_descent(
    hessian: np.ndarray, xy: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Run coordinate descent (Friedman, Hastie and Tibshirani, 2010) from the ridge solution."""
    b = np.linalg.lstsq(hessian, xy, rcond=STEP_TOLERANCE)[0]
    for _ in range(MAX_ITERATIONS if l1_penalty else 0):
        previous_b = b.copy()
        for j in np.flatnonzero(np.diag(hessian)):
            partial_residual_cov = xy[j] - hessian[j] @ b + hessian[j, j] * b[j]
            b[j] = (
                partial_residual_cov
                - np.clip(partial_residual_cov, -l1_penalty, l1_penalty)
            ) / hessian[j, j]
        if np.abs(b - previous_b).max() < STEP_TOLERANCE:
            break
    return b
