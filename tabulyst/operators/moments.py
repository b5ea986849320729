"""Sufficient statistics for linear models and PCA: count, mean and scatter matrix of vectors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.support.batches import aggregate_batches
from tabulyst.support.small import TooLargeError
from tabulyst.support.vectors import as_matrix

MAX_WIDTH = 5000


class Moments(NamedTuple):
    """Row count, mean and scatter matrix of a vector column.

    ``scatter`` sums the outer products of the centred vectors; it is exactly 0 for constants.
    """

    rows: int
    mean: np.ndarray
    scatter: np.ndarray


def vector_moments(
    df: DataFrame, vectors: Sequence[ColumnOrName], widths: Sequence[int]
) -> list[Moments]:
    """Compute the moments of several array columns in one pass, skipping incomplete vectors."""
    check_width(max(widths))

    def compute_batch_moments(batch: pa.RecordBatch) -> list[tuple]:
        matrices = (as_matrix(column, skip_incomplete=True) for column in batch.columns)
        return list(map(matrix_moments, matrices, widths))

    merged = aggregate_batches(
        df.select(
            *(col(vector).alias(f"vector_{i}") for i, vector in enumerate(vectors))
        ),
        compute_batch_moments,
        lambda left, right: list(map(merge_moments, left, right)),
        summary_bytes=8 * sum(width**2 for width in widths),
    )
    return [Moments(*summary) for summary in merged or map(_empty_moments, widths)]


def check_width(width: int) -> None:
    """Raise ``TooLargeError`` if the scatter matrix would be too large for a single process."""
    if width > MAX_WIDTH:
        raise TooLargeError(f"more than {MAX_WIDTH} entries per vector")


def matrix_moments(matrix: np.ndarray, width: int) -> tuple:
    """Compute the fields of :class:`Moments` for the rows of a matrix."""
    if not len(matrix):
        return _empty_moments(width)
    # Subtract the first row so that constant columns centre to exactly 0, without rounding error.
    centred = matrix - matrix[0]
    offset = centred.mean(axis=0)
    centred -= offset
    return len(matrix), matrix[0] + offset, centred.T @ centred


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque.

    This avoids catastrophic cancellation when the means are large.
    """
    (left_count, left_mean, left_scatter), (right_count, right_mean, right_scatter) = (
        left,
        right,
    )
    right_weight = right_count / max(left_count + right_count, 1)
    delta = right_mean - left_mean
    scatter = (
        left_scatter
        + right_scatter
        + np.outer(delta, delta * (left_count * right_weight))
    )
    return left_count + right_count, left_mean + delta * right_weight, scatter


def _empty_moments(width: int) -> tuple:
    return 0, np.zeros(width), np.zeros((width, width))
