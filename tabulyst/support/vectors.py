"""Batch vector distances and a compact binary encoding for shuffling vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, size, struct
from pyspark.sql.types import StructType

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.support.batches import get_common_length, to_matrix, to_numpy

# Ordered by item size. Sizes are unique, so a packed vector's byte length identifies its dtype.
STORAGE_TYPES = (np.uint8, np.int16, np.float32, np.float64)
VALUES_PER_CHUNK = 1 << 19
MIN_ROWS_PER_CHUNK = 128


def get_count_and_dimension(df: DataFrame, features: ColumnOrName) -> tuple[int, int]:
    """Return the number of vectors and their dimension."""
    num_rows, dim = df.agg(count("*"), F.max(vector_dimension(df, features))).first()
    return num_rows, dim or 0


def compact(content: ColumnOrName, dim: int) -> Column:
    """Wrap :func:`packed` vectors and their dimension in a struct that :func:`as_matrix` accepts.

    Spark serializes arrays to and from tasks element by element, but copies binary values in bulk.
    """
    return struct(col(content).alias("content"), lit(dim).alias("width"))


def vector_dimension(df: DataFrame, features: ColumnOrName) -> Column:
    """Return the dimension of each array or :func:`compact` vector."""
    is_compact = isinstance(df.select(col(features)).schema[0].dataType, StructType)
    return col(features)["width"] if is_compact else size(col(features))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, skip_incomplete: bool = False
) -> np.ndarray:
    """Convert arrays or :func:`compact` vectors to a matrix, like ``to_matrix``.

    Compact vectors are always complete, so ``skip_incomplete`` only applies to arrays.
    """
    if not pa.types.is_struct(vectors.type):
        return to_matrix(vectors, skip_incomplete)
    content, dims = vectors.flatten()
    return unpack_matrix(content, pc.max(dims).as_py() or 0)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication."""
    origin = others.mean(axis=0)
    points, others = points - origin, others - origin
    distances = points @ (-2 * others.T)
    distances += squared_norms(points)[:, None]
    distances += squared_norms(others)
    return np.maximum(distances, 0, out=distances)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def row_slices(num_rows: int, values_per_row: int) -> Iterator[slice]:
    """Chunk rows to limit intermediate memory use while keeping matrix products efficient."""
    step = max(MIN_ROWS_PER_CHUNK, VALUES_PER_CHUNK // max(values_per_row, 1))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def downcast_lossless(matrix: np.ndarray) -> np.ndarray:
    """Cast the matrix to the smallest lossless storage dtype, e.g. uint8 for pixel values."""
    return next(
        converted for converted, is_lossless in _copies(matrix) if is_lossless.all()
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row to bytes so Spark can transfer it without per-element conversion.

    Each row uses its own smallest lossless dtype, so equal rows encode identically in any batch.
    """
    rows, pending = np.empty(len(matrix), object), np.ones(len(matrix), bool)
    for converted, is_lossless in _copies(matrix):
        rows[pending & is_lossless] = [
            row.tobytes() for row in converted[pending & is_lossless]
        ]
        pending &= ~is_lossless
        if not pending.any():
            break
    return pa.array(rows, pa.binary())


def unpack_matrix(
    column: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Deserialize the output of :func:`pack_matrix` into a matrix."""
    matrix = np.empty((len(column), dim), dtype)
    byte_lengths = to_numpy(pc.binary_length(column))
    for storage_type in STORAGE_TYPES:
        mask = byte_lengths == dim * np.dtype(storage_type).itemsize
        if mask.any():
            content = b"".join(to_numpy(column)[mask])
            matrix[mask] = np.frombuffer(content, storage_type).reshape(-1, dim)
    return matrix


def unpack_to_smallest_dtype(
    column: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    """Call :func:`unpack_matrix` with the smallest lossless dtype. Requires at least one row."""
    max_bytes = pc.max(pc.binary_length(column)).as_py()
    return unpack_matrix(column, dim, infer_storage_type(max_bytes, dim))


def infer_storage_type(packed_bytes: int, dim: int) -> type:
    """Infer a packed vector's dtype from its byte length.

    The dtype can also represent any vector of the same dimension packed into fewer bytes.
    """
    return next(
        dtype
        for dtype in STORAGE_TYPES
        if dim * np.dtype(dtype).itemsize >= packed_bytes
    )


def packed(features: ColumnOrName) -> Column:
    """Serialize an array column to binary with :func:`pack_matrix`."""

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[rows]
            for rows in row_slices(len(vectors), 8 * get_common_length(vectors))
        )
        packed_chunks = [pack_matrix(to_matrix(chunk)) for chunk in chunks]
        return pa.chunked_array(packed_chunks, pa.binary()).combine_chunks()

    return pack(col(features))


def _copies(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matrix cast to each storage dtype, with a mask of the rows cast losslessly."""
    for storage_type in STORAGE_TYPES:
        with np.errstate(invalid="ignore", over="ignore"):
            converted = matrix.astype(storage_type)
        yield converted, (converted == matrix).all(axis=1)
