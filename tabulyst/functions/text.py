"""Strict parsers for string columns.

Spark's casts accept values that are invalid in a data file, such as ``NaN``, ``1f`` or a trailing
newline, so each parser validates the format first and returns null for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, translate, when
from pyspark.sql.types import DataType

from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.numeric import finite_or_null

DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DECIMAL_COMMA_PATTERN = r"\A-?[0-9]+([,.][0-9]+)?\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
SPREADSHEET_INTEGER_PATTERN = r"\A *(-?[0-9]+)(\.0)? *\z"
LOCAL_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces."""
    return when(col(text).rlike(DECIMAL), finite_or_null(col(text).try_cast("double")))


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number with an optional decimal comma or point, such as ``-2,5``."""
    number = replace(col(text), lit(","), lit(".")).try_cast("double")
    return when(col(text).rlike(DECIMAL_COMMA_PATTERN), number)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer. Decimal points are not allowed."""
    return when(col(text).rlike(INTEGER_PATTERN), col(text).try_cast("bigint"))


def parse_spreadsheet_integer(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Parse an integer that fits ``data_type``, accepting spreadsheet-style ``12.0`` for 12."""
    return regexp_extract(col(text), SPREADSHEET_INTEGER_PATTERN, 1).try_cast(data_type)


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return when(
        col(text).rlike(LOCAL_TIMESTAMP_PATTERN), col(text).try_cast("timestamp_ntz")
    )


def sanitize_feature_name(text: ColumnOrName) -> Column:
    """Build a feature name by removing spaces and replacing hyphens with underscores."""
    return translate(col(text), "- ", "_")
