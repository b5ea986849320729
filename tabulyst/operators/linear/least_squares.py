"""Ordinary least squares for any number of models in one pass over the data.

Collinear terms, such as an indicator for every level of a category, are supported. Such models use
the minimum-norm solution and rank-based degrees of freedom, neither of which MLlib reports.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, when, zip_with

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.operators.features import assemble_vector
from tabulyst.operators.linear.categories import (
    Design,
    DesignSummary,
    Levels,
    level_effects,
    summarise_designs,
    order_by_cardinality,
)
from tabulyst.operators.moments import Moments

# Fractions of the variance below which an eigenvalue or the residual is treated as rounding error.
RANK_TOLERANCE = 1e-11
EXACT_FIT_TOLERANCE = 1e-14


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A regression of a response on an intercept and named terms, over rows matching ``where``.

    Each level listed in ``categories`` adds an indicator; one category may have high cardinality.
    Rows with a null or non-finite response or term, or with an unlisted level, are skipped.
    """

    response: ColumnOrName
    terms: Mapping[str, ColumnOrName]
    where: Column | None = None
    categories: Levels = field(default_factory=dict)

    @classmethod
    def on(
        cls, response: str, names: Iterable[str], where: Column | None = None
    ) -> LinearModel:
        """Create a model whose terms are the named columns."""
        return cls(response, {name: name for name in names}, where)

    def observation(self) -> Column:
        """Return an array column of the terms followed by the response."""
        return self.restricted(assemble_vector([*self.terms.values(), self.response]))

    def restricted(self, value: Column) -> Column:
        """Return ``value`` for rows matching ``where``, and null otherwise."""
        return value if self.where is None else when(self.where, value)

    def combination(self, intercept: float, slopes: np.ndarray) -> Column:
        """Return the intercept plus the dot product of the terms and ``slopes``."""
        products = zip_with(
            assemble_vector(self.terms.values()), lit(slopes), lambda x, b: x * b
        )
        return aggregate(products, lit(float(intercept)), lambda acc, x: acc + x)


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A fitted model. ``variances`` holds the coefficient variances for unit error variance."""

    model: LinearModel
    rows: int
    rank: int
    coefficients: np.ndarray
    variances: np.ndarray
    residual_squares: float
    total_squares: float
    condition_number: float | None

    @property
    def term_names(self) -> list[str]:
        """The term names, in the same order as ``coefficients``."""
        categories = order_by_cardinality(self.model.categories).items()
        indicator_names = (
            f"{name}={level}" for name, levels in categories for level in levels
        )
        return ["intercept", *indicator_names, *self.model.terms]

    @property
    def residual_df(self) -> int:
        """The residual degrees of freedom."""
        return self.rows - self.rank

    @property
    def r_squared(self) -> float | None:
        """The fraction of variance explained, or ``None`` for a constant response."""
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )

    def prediction(self) -> Column:
        """Return the prediction for any row with the model's terms; null if fitted on no rows."""
        if not self.rows:
            return lit(None).cast("double")
        levels = order_by_cardinality(self.model.categories)
        [intercept], effects, slopes = np.split(
            self.coefficients, [1, 1 + sum(map(len, levels.values()))]
        )
        base_prediction = self.model.combination(intercept, slopes)
        return (
            base_prediction + level_effects(levels, effects)
            if levels
            else base_prediction
        )

    def residual(self) -> Column:
        """Return actual minus fitted values; null or non-finite for rows the model skips."""
        return self.model.restricted(col(self.model.response) - self.prediction())


def fit_least_squares(
    df: DataFrame, models: Mapping[str, LinearModel]
) -> dict[str, LinearFit]:
    """Fit all models in one pass and return the fits keyed by model name."""
    designs = [
        Design(
            model.observation(),
            len(model.terms) + 1,
            order_by_cardinality(model.categories),
        )
        for model in models.values()
    ]
    fits = map(_solve, models.values(), summarise_designs(df, designs))
    return dict(zip(models, fits, strict=True))


def _solve(model: LinearModel, summary: DesignSummary) -> LinearFit:
    """Solve the normal equations, standardised so that feature scale does not affect conditioning.

    Slopes use the within-group estimator, with one intercept per group. Each level of the absorbed
    category is a group; without categories, all rows form a single group.
    """
    num_rows, mean, scatter = summary.moments
    counts = np.append(0 if model.categories else num_rows, summary.counts)
    group_means = np.vstack(
        [mean, summary.sums / np.maximum(summary.counts, 1)[:, None]]
    )
    group_means[counts == 0] = 0
    within_scatter = scatter - (group_means - mean).T * counts @ (group_means - mean)
    is_constant = np.diag(scatter)[:-1] == 0
    scale = np.sqrt(np.diag(scatter)[:-1] + is_constant)
    eigenvalues, eigenvectors = np.linalg.eigh(
        within_scatter[:-1, :-1] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > RANK_TOLERANCE

    # Map each eigenvector to the original coefficient scale, with offsetting group intercepts.
    slopes = eigenvectors / scale[:, None]
    directions = np.vstack([-group_means[:, :-1] @ slopes, slopes])
    whitened = directions[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    projected_response = whitened[len(counts) :].T @ within_scatter[:-1, -1]
    solution = whitened @ projected_response + np.pad(
        group_means[:, -1], (0, len(slopes))
    )
    group_mean_variances = np.pad(
        (counts > 0) / np.maximum(counts, 1), (0, len(slopes))
    )

    # Project out the null space of the design matrix to get the minimum-norm solution.
    null_vectors = [directions[:, ~is_nonzero]]
    if model.categories:
        null_vectors.append(np.pad(np.append(-1, counts[1:] > 0), (0, len(slopes))))
    null_basis = np.linalg.qr(np.column_stack(null_vectors)).Q
    is_present = np.concatenate(
        [[True], counts[1:] > 0, ~is_constant | (mean[:-1] != 0)]
    )
    whitened -= null_basis @ (null_basis.T @ whitened)
    correction = (
        null_basis @ (null_basis.T * group_mean_variances @ null_basis)
        - 2 * group_mean_variances[:, None] * null_basis
    ) * null_basis
    variances = np.maximum(group_mean_variances + correction.sum(axis=1), 0) + (
        whitened**2
    ).sum(axis=1)

    rank = np.count_nonzero(counts) + int(is_nonzero.sum())
    residual_squares = within_scatter[-1, -1] - projected_response @ projected_response
    total_squares = scatter[-1, -1]
    is_exact_fit = residual_squares <= EXACT_FIT_TOLERANCE * total_squares
    inverse_root = np.column_stack([np.sqrt(group_mean_variances), whitened])
    is_full_rank = num_rows and not null_basis.size
    return LinearFit(
        model=model,
        rows=num_rows,
        rank=min(num_rows, int(rank)),
        coefficients=np.where(
            is_present, solution - null_basis @ (null_basis.T @ solution), 0
        ),
        variances=np.where(is_present, variances, 0),
        residual_squares=(
            0.0 if is_exact_fit or num_rows <= rank else float(residual_squares)
        ),
        total_squares=float(total_squares),
        condition_number=(
            _condition_number(summary.moments, inverse_root) if is_full_rank else None
        ),
    )


def _condition_number(moments: Moments, inverse_root: np.ndarray) -> float:
    """Return the condition number of the design matrix.

    For accuracy, the smallest singular value is derived from the largest one of the inverse.
    """
    column_means = np.concatenate([[1], moments.mean[:-1]])
    gram = moments.rows * np.outer(column_means, column_means)
    gram[1:, 1:] += moments.scatter[:-1, :-1]
    return math.sqrt(np.linalg.norm(gram, 2)) * float(np.linalg.norm(inverse_root, 2))
