"""Read CSV files with a header as strings, with an explicit schema, or with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, replace, when
from pyspark.sql.types import StringType, StructField, StructType

from tabulyst.functions.columns import col
from tabulyst.functions.text import parse_decimal, parse_integer
from tabulyst.operators.table import cast_columns, cleaned_names
from tabulyst.support.storage import checkpoint

# Use RFC 4180 quoting, and validate each file's header against the schema instead of ignoring it.
DIALECT = {"header": "true", "escape": '"', "enforceSchema": "false"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool | None = None,
    nrows: int | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files. Without a schema, all columns are strings. Empty fields are read as null.

    With ``multiline``, quoted fields may contain line breaks, but each file is read by a single
    task. By default, the input is scanned to detect whether this is needed. Other ``options``,
    such as ``sep``, are passed to Spark's CSV reader.
    """
    if multiline is None:
        multiline = has_unbalanced_quotes(spark, path, options.get("quote", '"'))
    reader = spark.read.options(**{**DIALECT, "multiLine": multiline, **options})
    df = (reader if schema is None else reader.schema(schema)).csv(path)
    return df if nrows is None else df.limit(nrows)


def has_unbalanced_quotes(spark: SparkSession, path: str, quote: str = '"') -> bool:
    """Return whether any line has an odd number of quotes, which suggests a multiline field."""
    quote_count = length("value") - length(replace("value", lit(quote)))
    return (
        bool(quote) and spark.read.text(path).filter(quote_count % 2 == 1).count() > 0
    )


def read_csv_inferring_types(
    spark: SparkSession, path: str, *, multiline: bool | None = None, **options: str
) -> DataFrame:
    """Read CSV files, clean the column names and cast to the types from :func:`infer_types`.

    The header is read as a data row because Spark would silently rename duplicate columns.
    """
    header_row = read_csv(
        spark, path, multiline=True, **options, header="false"
    ).first()
    header = [name or "" for name in header_row]
    column_names = cleaned_names(
        name or f"_c{position}" for position, name in enumerate(header)
    )
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = checkpoint(
        read_csv(spark, path, schema, multiline=multiline, **options).toDF(
            *column_names
        )
    )
    return cast_columns(raw_df, infer_types(raw_df))


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer 'bigint', 'double' or 'string' for each string column in one pass over all rows.

    Unlike Spark's built-in inference, this leaves dates, 'true' and 'NaN' as strings.
    """
    agg_exprs = []
    for column in map(col, raw_df.columns):
        narrowest_type_index = (
            when(parse_integer(column).isNotNull(), 0)
            .when(parse_decimal(column).isNotNull(), 1)
            .when(column.isNotNull(), 2)
        )
        agg_exprs.append(coalesce(F.max(narrowest_type_index), lit(2)))
    widest_type_indices = raw_df.agg(*agg_exprs).first()
    types = ("bigint", "double", "string")
    return {
        name: types[index]
        for name, index in zip(raw_df.columns, widest_type_indices, strict=True)
    }
