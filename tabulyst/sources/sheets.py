"""Parse raw spreadsheet rows, where each sheet has banner rows and its own column order.

The input has ``row_id`` (unique, ascending within a sheet), ``sheet_name`` and ``cells``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tabulyst.functions.columns import col
from tabulyst.functions.text import parse_spreadsheet_integer
from tabulyst.operators.joins import join_lookup
from tabulyst.operators.ordering import head
from tabulyst.support.storage import checkpoint


class ParsedSheets(NamedTuple):
    """Typed rows, rejected rows with their ``reason``, and each header's ``missing_columns``."""

    rows: DataFrame
    quarantine: DataFrame
    headers: DataFrame


def promote_header(sheet_rows: DataFrame, banner_rows: int = 1) -> DataFrame:
    """Return each sheet's ``header_row`` after the banner, with trimmed, lowercase ``names``."""
    leading_rows = head(sheet_rows, banner_rows + 1, ["row_id"], by=["sheet_name"])
    return leading_rows.filter(F.col("place") == banner_rows + 1).select(
        "sheet_name",
        F.col("row_id").alias("header_row"),
        transform("cells", lambda cell: lower(trim(cell))).alias("names"),
    )


def parse_integer_sheets(
    sheet_rows: DataFrame,
    schema: StructType,
    header_names: Mapping[str, str] | None = None,
    banner_rows: int = 1,
) -> ParsedSheets:
    """Extract the integer columns in ``schema`` from every sheet by header name.

    ``header_names`` maps column names to headers where they differ. For duplicate headers, the
    first is used. Data rows with any missing or invalid cell are quarantined.
    """
    expected_headers = [(header_names or {}).get(name, name) for name in schema.names]
    column_indices = transform(
        lit(expected_headers), lambda name: array_position("names", name) - 1
    )
    headers = checkpoint(
        promote_header(sheet_rows, banner_rows).select(
            "sheet_name",
            "header_row",
            column_indices.cast("array<int>").alias("places"),
            array_except(lit(expected_headers), "names").alias("missing_columns"),
        )
    )
    value_columns = (
        parse_spreadsheet_integer(
            get("cells", F.col("places")[i]), field.dataType
        ).alias(field.name)
        for i, field in enumerate(schema)
    )
    parsed_df = checkpoint(
        join_lookup(sheet_rows, headers.drop("missing_columns"), ["sheet_name"])
        .filter(F.col("row_id") > F.col("header_row"))
        .select("row_id", "sheet_name", "cells", *value_columns)
    )
    invalid_columns = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in schema.names)
    )
    reason = concat(lit("absent or invalid: "), invalid_columns).alias("reason")
    return ParsedSheets(
        rows=parsed_df.filter(invalid_columns == "").select(
            "row_id", *map(col, schema.names)
        ),
        quarantine=parsed_df.filter(invalid_columns != "").select(
            "sheet_name", "row_id", reason, "cells"
        ),
        headers=headers.drop("places"),
    )
