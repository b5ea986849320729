"""Ingest raw diamond data and convert its string columns to numeric types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from tabulyst.functions.categories import ordinal_rank
from tabulyst.functions.text import parse_decimal
from tabulyst.operators.profile import describe_all, null_counts
from tabulyst.sources.csv_files import read_csv
from tabulyst.sources.sinks import publish_tables
from tabulyst.sources.tables import read_table
from tabulyst.support.parallel import ensure_min_partitions
from tabulyst.support.storage import checkpoint

COLUMNS = (
    "carat",
    "cut",
    "color",
    "clarity",
    "depth_pct",
    "table_pct",
    "price",
    "x",
    "y",
    "z",
)
FEATURES = tuple(name for name in COLUMNS if name != "price")
# Ordered categories for each grade column; ordinal encoding starts at 1.
GRADES = {
    "cut": ("Fair", "Good", "Very Good", "Premium", "Ideal"),
    "color": ("D", "E", "F", "G", "H", "I", "J"),
    "clarity": ("I1", "SI2", "SI1", "VS2", "VS1", "VVS2", "VVS1", "IF"),
}
CSV_SCHEMA = ", ".join(["diamond_id bigint", *(f"{name} string" for name in COLUMNS)])


def read_raw_diamonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``diamonds`` table with its unparsed string columns."""
    return read_table(spark, data_dir, "diamonds")


def to_numeric(raw_df: DataFrame) -> DataFrame:
    """Ordinal-encode the grades and parse other columns as numbers. Invalid values become null."""
    return raw_df.select(
        "diamond_id", *(_parse_column(name).alias(name) for name in COLUMNS)
    )


def materialize_numeric(raw_df: DataFrame) -> DataFrame:
    """Checkpoint the result of :func:`to_numeric` so jobs that reuse it parse only once."""
    return checkpoint(to_numeric(ensure_min_partitions(raw_df)))


def ingest_diamond_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load CSV files into a numeric table of diamonds, preserving all rows.

    Publishes and returns ``diamonds``. Per-column null counts before and after conversion are
    published as ``nulls``. ``multiline`` is passed to ``read_csv``.
    """
    raw_df = checkpoint(read_csv(spark, path, CSV_SCHEMA, multiline=multiline))
    diamonds = materialize_numeric(raw_df)
    nulls_before = null_counts(raw_df).select(
        "column_name", col("missing").alias("before")
    )
    nulls_after = null_counts(diamonds).select(
        "column_name", col("missing").alias("after")
    )
    tables = {
        "diamonds": diamonds,
        "nulls": nulls_before.join(nulls_after, "column_name"),
    }
    return publish_tables(tables, output_dir)["diamonds"]


def diamond_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diamonds that cannot be modelled, listing null and invalid columns separately."""
    null_checks = (when(isnull(name), name) for name in COLUMNS)
    parse_checks = (
        when(isnotnull(name) & _parse_column(name).isNull(), name) for name in COLUMNS
    )
    validation_df = read_raw_diamonds(spark, data_dir).select(
        "diamond_id",
        concat_ws(",", *null_checks).alias("null_columns"),
        concat_ws(",", *parse_checks).alias("invalid_columns"),
    )
    return validation_df.filter(
        (col("null_columns") != "") | (col("invalid_columns") != "")
    )


def diamond_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every converted column to sanity-check the conversion."""
    summary = describe_all(
        materialize_numeric(read_raw_diamonds(spark, data_dir)).select(*COLUMNS)
    )
    return summary.drop("min_text", "max_text")


def _parse_column(name: str) -> Column:
    return ordinal_rank(name, GRADES[name]) if name in GRADES else parse_decimal(name)
