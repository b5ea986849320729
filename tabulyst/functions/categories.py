"""Conditional labels, binning, and indicator and ordinal encoding."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, nullif, when

from tabulyst.functions.columns import ColumnOrName, col


def label_when(condition: Column, true_label: Any, false_label: Any) -> Column:
    """Map a condition to ``true_label`` or ``false_label``. A null condition returns null."""
    return when(condition, true_label).when(~condition, false_label)


def indicator(value: ColumnOrName, level: Any) -> Column:
    """Return 1 if the value equals ``level`` and 0 otherwise, using null-safe equality."""
    return col(value).eqNullSafe(level).cast("int")


def ordinal_rank(value: ColumnOrName, levels: Sequence) -> Column:
    """Return the 1-based position of the value in ``levels``, or null if it is not found."""
    return nullif(array_position(lit(list(levels)), col(value)), lit(0)).cast("int")


def cut(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = False,
) -> Column:
    """Return the label of the bin ``[a, b)``, or ``(a, b]`` if ``right``; null if out of range."""
    number = col(value)
    cases = []
    for (low, high), label in zip(pairwise(edges), labels, strict=True):
        in_bin = (
            (number > low) & (number <= high)
            if right
            else (number >= low) & (number < high)
        )
        cases.append(when(in_bin, label))
    return coalesce(*cases)
