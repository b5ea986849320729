"""Statistics and reshaping for numeric array columns, such as curves and images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    exists,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from tabulyst.functions.columns import ColumnOrName, col


def array_sum(values: ColumnOrName) -> Column:
    """Sum the non-null elements."""
    zero = lit(0.0)
    return aggregate(col(values), zero, lambda acc, x: acc + coalesce(x, zero))


def array_count(values: ColumnOrName) -> Column:
    """Count the non-null elements."""
    return size(array_compact(col(values)))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return try_divide(array_sum(values), array_count(values))


def array_std(values: ColumnOrName) -> Column:
    """Return the population standard deviation of non-null elements, or null if there are none."""
    means = array_repeat(array_mean(values), size(col(values)))
    return sqrt(try_divide(squared_distance(values, means), array_count(values)))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the squared Euclidean distance over positions where both arrays are non-null."""
    diffs = zip_with(col(left), col(right), lambda a, b: a.cast("double") - b)
    return aggregate(
        diffs, lit(0.0), lambda acc, diff: coalesce(acc + diff * diff, acc)
    )


def is_complete(values: ColumnOrName, length: int) -> Column:
    """Check that an array has exactly ``length`` elements and no nulls. False for a null array."""
    complete = (size(col(values)) == length) & ~exists(
        col(values), lambda x: x.isNull()
    )
    return coalesce(complete, lit(False))


def reshape(values: ColumnOrName, num_rows: int, num_cols: int) -> Column:
    """Reshape a flat array into a 2D array in row-major order."""
    return array(
        *(F.slice(col(values), row * num_cols + 1, num_cols) for row in range(num_rows))
    )
