"""Helpers for serializing embeddings for shuffles and computing cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.support.batches import to_numpy
from tabulyst.support.vectors import pack_matrix


def pack_embedding(vector: ColumnOrName) -> Column:
    """Serialize a vector to bytes losslessly.

    Returns null if the vector is null, is all zeros, or contains a non-finite value.
    """

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        dims = to_numpy(pc.list_value_length(vectors).fill_null(0))
        packed = np.full(len(vectors), None)
        for dim in np.unique(dims[dims > 0]):
            rows = np.flatnonzero(dims == dim)
            values = to_numpy(pc.list_flatten(vectors.take(rows))).astype(np.float64)
            matrix = values.reshape(len(rows), dim)
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            packed[rows[is_valid]] = to_numpy(pack_matrix(matrix[is_valid]))
        return pa.array(packed, pa.binary())

    return pack(col(vector))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike a matrix product, this rounds reproducibly."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
        (right * right).sum(axis=1)
    )
    return (left * right).sum(axis=1) / norm_products


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, so that their squares cannot overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)
