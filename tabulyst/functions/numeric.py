"""Arithmetic helpers that return null instead of raising when a result is undefined."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from tabulyst.functions.columns import ColumnOrName, col


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not infinite or NaN. Uses comparisons to allow predicate pushdown."""
    return (col(value) > -math.inf) & (col(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return when(is_finite(value), col(value))


def scale_and_truncate(value: ColumnOrName, factor: float) -> Column:
    """Multiply and truncate toward zero. The result stays a double to avoid integer overflow."""
    scaled = col(value) * float(factor)
    return finite_or_null(scaled - scaled % 1)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return call_function("div", col(dividend), lit(divisor))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(col(numerator), col(denominator)), lit(0.0))


def relative_loss(base: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the relative decrease from ``base`` to ``value``, or null if ``base`` is 0."""
    return try_divide(col(base).cast("double") - col(value), col(base))


def within_tolerance(
    prediction: ColumnOrName, actual: ColumnOrName, tolerance: float
) -> Column:
    """Return 1 if the prediction, rounded half away from zero, is within ``tolerance``, else 0."""
    return (F.abs(F.round(col(prediction)) - col(actual)) <= tolerance).cast("int")
