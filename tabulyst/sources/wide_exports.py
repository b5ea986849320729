"""Parse wide meter exports with one line per timestamp and one column per series.

The files are semicolon-delimited and use decimal commas. Each has its own header, so there is no
common schema. Lines are split in Spark and zipped with their file's header, which unpivots any
number of columns into long format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tabulyst.functions.text import parse_decimal_comma, parse_local_timestamp
from tabulyst.operators.joins import join_lookup
from tabulyst.operators.ordering import with_position
from tabulyst.sources.tables import ParseResult
from tabulyst.support.storage import checkpoint

SEPARATOR = ";"
TRIM_CHARS = ' "'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line_id``, ``file_name`` and ``line``, numbered by file name and offset."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    numbered_df = with_position(checkpoint(lines), ["file_name", "block", "serial"])
    return numbered_df.select(col("position").alias("line_id"), "file_name", "line")


def read_wide_exports(spark: SparkSession, path: str) -> ParseResult:
    """Read export files without modifying them; see :func:`parse_wide_exports`."""
    return parse_wide_exports(read_lines(spark, path))


def parse_wide_exports(lines: DataFrame) -> ParseResult:
    """Unpivot to ``series``, ``ts`` and ``value`` per ``file_name``, ``line_id`` and ``field``.

    The line with the lowest ``line_id`` in each file is its header. Data lines are quarantined
    unless they match the header's field count and start with a valid timestamp. Non-numeric values
    become null.
    """
    data_lines = (
        join_lookup(lines, _extract_headers(lines), ["file_name"])
        .filter(col("line_id") > col("header_id"))
        .withColumn("fields", split("line", SEPARATOR))
        .withColumn(
            "ts",
            parse_local_timestamp(_trim_field(substring_index("line", SEPARATOR, 1))),
        )
    )
    reason = when(size("fields") != size("header"), "wrong number of fields").when(
        isnull("ts"), "invalid time"
    )
    cells = data_lines.filter(reason.isNull()).select(
        "file_name",
        "line_id",
        "ts",
        posexplode(arrays_zip("header", "fields")).alias("field", "cell"),
    )
    long_df = cells.filter(col("field") > 0).select(
        "file_name",
        "line_id",
        "field",
        col("cell.header").alias("series"),
        "ts",
        parse_decimal_comma(_trim_field(col("cell.fields"))).alias("value"),
    )
    validation_df = data_lines.select(
        "file_name", "line_id", "line", reason.alias("reason")
    )
    return ParseResult(long_df, validation_df.filter(isnotnull("reason")))


def extract_series_names(lines: DataFrame) -> DataFrame:
    """Return the distinct ``series`` in the headers, including those with no valid data lines."""
    names = _extract_headers(lines).select(
        posexplode("header").alias("field", "series")
    )
    return names.filter(col("field") > 0).select("series").distinct()


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_line = F.min(struct("line_id", "line"))
    return lines.groupBy("file_name").agg(
        first_line["line_id"].alias("header_id"),
        transform(split(first_line["line"], SEPARATOR), _trim_field).alias("header"),
    )


def _trim_field(field: Column) -> Column:
    return btrim(field, lit(TRIM_CHARS))
