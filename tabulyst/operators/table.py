"""Bulk DataFrame operations for selecting, renaming, casting, filtering and reshaping."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, get, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import finite_or_null
from tabulyst.support.small import small_frame


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_floating(df: DataFrame, name: str) -> bool:
    """Return whether a column has a floating-point type, and so can hold NaN or infinity."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nullify_non_finite(df: DataFrame, name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null. Accepts any data type."""
    return finite_or_null(name) if is_floating(df, name) else col(name)


def select_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    positions: slice | Sequence[int] | None = None,
    numeric_only: bool = False,
) -> DataFrame:
    """Select columns by name, then by position within that selection, then by numeric type."""
    selected = list(df.columns if names is None else names)
    if isinstance(positions, slice):
        selected = selected[positions]
    elif positions is not None:
        selected = [selected[position] for position in positions]
    if numeric_only:
        numeric = set(numeric_columns(df))
        selected = [name for name in selected if name in numeric]
    return df.select(*map(col, selected))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)


def cleaned_names(
    names: Iterable[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Apply ``renames``, remove spaces and replace hyphens with underscores; raise on collision."""
    cleaned = [
        (renames or {}).get(name, name).replace(" ", "").replace("-", "_")
        for name in names
    ]
    name_counts = Counter(name.lower() for name in cleaned)
    collisions = sorted(name for name, count in name_counts.items() if count > 1)
    if collisions:
        raise ValueError(f"column names collide after cleaning: {collisions}")
    return cleaned


def clean_names(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns using :func:`cleaned_names`. Renames of missing columns are ignored."""
    return df.toDF(*cleaned_names(df.columns, renames))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast multiple columns. Invalid values raise an error if ``strict``, or else become null."""
    return df.withColumns(
        {
            name: col(name).cast(data_type) if strict else col(name).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def map_rows(df: DataFrame, **expressions: ColumnOrName) -> DataFrame:
    """Select native Spark expressions, using each keyword as the output column name."""
    return df.select(
        *(col(expression).alias(name) for name, expression in expressions.items())
    )


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Return the rows that satisfy all predicates."""
    return df.filter(reduce(operator.and_, predicates, lit(True)))


def filter_like(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Return the rows where the column matches a case-sensitive SQL ``LIKE`` pattern."""
    return df.filter(col(name).like(pattern))


def is_complete_row(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Build a predicate that is true when none of the columns is null, NaN or infinite."""
    conditions = (
        nullify_non_finite(df, name).isNotNull() for name in names or df.columns
    )
    return reduce(operator.and_, conditions)


def drop_incomplete_rows(
    df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the columns."""
    return df.filter(is_complete_row(df, names))


def rows_with_nulls(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the rows that :func:`drop_incomplete_rows` would drop."""
    return df.filter(~is_complete_row(df, names))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_groups(
    df: DataFrame, by: Sequence[str], groups: Iterable[Sequence]
) -> DataFrame:
    """Append a row per group with null non-key columns, so empty groups are still reported."""
    placeholder_df = small_frame(
        df.sparkSession, groups, df.select(*map(col, by)).schema.toNullable()
    )
    return union_by_name(df, placeholder_df)


def wide_to_long(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    name: str = "column_name",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns or named expressions into name/value rows, preserving nulls."""
    if not isinstance(columns, Mapping):
        columns = {column: col(column) for column in columns}
    structs = (
        struct(lit(key).alias(name), expr.alias(value)) for key, expr in columns.items()
    )
    return df.select(*map(col, keep), inline(array(*structs)))


def array_to_columns(
    df: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace an array column with one column per element; out-of-range elements are null."""
    elements = {
        name: get(col(array_col), index) for index, name in enumerate(output_cols)
    }
    return df.withColumns(elements).drop(array_col)


def sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named by its keyword, then run ``statement``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def materialize(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> DataFrame:
    """Eagerly cache a DataFrame for interactive reuse. The caller must ``unpersist`` it."""
    cached_df = df.persist(level)
    cached_df.count()
    return cached_df
