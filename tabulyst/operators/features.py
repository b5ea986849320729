"""Categorical encoding and numeric scaling.

Fitting is separate from transforming, so levels and ranges learned from training data can be applied
to other data. The transform step is a plain projection.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, when

from tabulyst.functions.categories import indicator, ordinal_rank
from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import finite_or_null
from tabulyst.operators.bins import Range, column_ranges
from tabulyst.operators.grouping import breakdowns
from tabulyst.operators.joins import join_lookup
from tabulyst.operators.ordering import with_position
from tabulyst.support.small import TooLargeError, collect_bounded, small_frame

# Cardinality limits for levels that each become a column or vector entry, or are only listed.
MAX_LEVELS = 4096
MAX_LISTED_LEVELS = 1 << 20
MAX_LEVELS_IN_EXPRESSION = 256


def category_levels(
    df: DataFrame, names: Sequence[str], limit: int = MAX_LEVELS
) -> dict[str, list]:
    """Collect each column's sorted distinct non-null values in one pass.

    Raises ``TooLargeError`` if there are more than ``limit`` in total.
    """
    if not names:
        return {}
    rows = collect_bounded(
        breakdowns(df, [[name] for name in names], []), limit, "category levels"
    )
    return {
        name: sorted(row[name] for row in rows if row.breakdown == name)
        for name in names
    }


def one_hot_columns(
    levels: Mapping[str, Sequence], template: str = "{column}={level}"
) -> dict[str, Column]:
    """Build a named 0/1 expression per column and level. Unseen and null values are all zeros."""
    return {
        template.format(column=name, level=level): indicator(name, level)
        for name, values in levels.items()
        for level in values
    }


def dummies(
    df: DataFrame, names: Sequence[str], prefix: bool = True, drop_first: bool = False
) -> DataFrame:
    """Replace categorical columns with one-hot columns named ``column_level`` or just ``level``."""
    levels = {
        name: values[drop_first:] for name, values in category_levels(df, names).items()
    }
    dummy_cols = one_hot_columns(levels, "{column}_{level}" if prefix else "{level}")
    if len({name.lower() for name in dummy_cols}) < sum(map(len, levels.values())):
        raise ValueError(
            "two levels would get the same column name, as Spark ignores case"
        )
    passthrough_cols = (col(name) for name in df.columns if name not in names)
    return df.select(
        *passthrough_cols, *(value.alias(name) for name, value in dummy_cols.items())
    )


def label_encode(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Encode each value as its zero-based index among the column's sorted distinct values.

    ``outputs`` maps input to output column names. Uses a lookup expression when cardinality is low,
    and a distributed rank and join otherwise.
    """
    try:
        levels = category_levels(df, list(outputs), MAX_LEVELS_IN_EXPRESSION)
    except TooLargeError:
        return _label_encode_by_join(df, outputs)
    return df.withColumns(
        {outputs[name]: label_code(name, levels[name]) for name in outputs}
    )


def label_code(name: str, levels: Sequence) -> Column:
    """Return the zero-based index of the value in ``levels``, or null if it is not listed."""
    return ordinal_rank(name, levels) - 1


def min_max_scaled(value: ColumnOrName, bounds: Range) -> Column:
    """Compute ``(value - low) / (high - low)`` without clipping.

    Returns null for non-finite values, and otherwise 0 if ``low == high``.
    """
    low, high = bounds
    finite_value = finite_or_null(col(value).cast("double"))
    if low == high:
        return when(finite_value.isNotNull(), 0.0)
    return (finite_value - float(low)) / (float(high) - float(low))


def min_max_scale(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Min-max scale each column by its own range. ``outputs`` maps input to output column names."""
    ranges = column_ranges(df, list(outputs))
    return df.withColumns(
        {outputs[name]: min_max_scaled(name, ranges[name]) for name in outputs}
    )


def assemble_vector(values: Iterable[ColumnOrName]) -> Column:
    """Assemble columns into a feature vector of type ``array<double>``."""
    return array(*map(col, values)).cast("array<double>")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted levels and ranges that produce one-hot features followed by scaled numeric features."""

    levels: dict[str, list]
    ranges: dict[str, Range]

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str], numeric_cols: Sequence[str]
    ) -> Preprocessor:
        """Fit category levels and numeric ranges on ``df``."""
        return cls(category_levels(df, categories), column_ranges(df, numeric_cols))

    @classmethod
    def from_frame(cls, state: DataFrame) -> Preprocessor:
        """Deserialize a preprocessor from the output of :meth:`to_frame`."""
        params = {"levels": {}, "range": {}}
        for row in sorted(collect_bounded(state, MAX_LEVELS, "encoded columns")):
            params[row.kind][row.column_name] = json.loads(row.learned)
        return cls(
            params["levels"], {name: tuple(r) for name, r in params["range"].items()}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted state to a DataFrame with one row per input column."""
        rows = [
            (name, "levels", json.dumps(values)) for name, values in self.levels.items()
        ]
        rows += [
            (name, "range", json.dumps(bounds)) for name, bounds in self.ranges.items()
        ]
        schema = "position int, column_name string, kind string, learned string"
        return small_frame(
            spark, [(position, *row) for position, row in enumerate(rows)], schema
        )

    def features(self) -> dict[str, Column]:
        """Return the feature expressions by name, in vector order."""
        scaled = {
            name: min_max_scaled(name, bounds) for name, bounds in self.ranges.items()
        }
        return {**one_hot_columns(self.levels), **scaled}

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add the feature vector column."""
        return df.withColumn(output, assemble_vector(self.features().values()))


def _label_encode_by_join(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    encoded = df
    for name, output in outputs.items():
        ranked = with_position(df.select(col(name)).dropna().distinct(), [name])
        codes = ranked.select(col(name), F.col("position").cast("int").alias(output))
        encoded = join_lookup(encoded, codes, [name], "left")
    return encoded
