"""Fault-tolerant parsing of JSON Lines files from untrusted sources.

Spark's JSON reader skips blank lines and coerces values, so a number can end up in a string
column. This module reads lines as text and parses them into variants, which preserve each value's
JSON type. No line is silently dropped, and a type mismatch nulls only the affected column.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    btrim,
    coalesce,
    collect_set,
    concat,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from tabulyst.functions.columns import col, quote
from tabulyst.sources.tables import ParseResult
from tabulyst.support.settings import session_setting
from tabulyst.support.storage import checkpoint

JSON_WHITESPACE = " \t\r\n"
# Maps a variant type name prefix to its JSON type.
VARIANT_TO_JSON_TYPE = {
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "struct",
}
# JSON types accepted by each Spark column type.
COMPATIBLE_JSON_TYPES = {
    "bigint": ["long"],
    "double": ["long", "double"],
    "string": ["string"],
    "boolean": ["boolean"],
}


def read_json(
    spark: SparkSession,
    path: str,
    schema: str,
    required: str,
    keys: Mapping[str, str] | None = None,
) -> ParseResult:
    """Read JSON Lines files with an explicit schema; see :func:`parse_json_lines`."""
    return parse_json_lines(read_text_lines(spark, path), schema, required, keys)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line`` columns, one row per line."""
    text_df = spark.read.text(path, lineSep="\n")
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def parse_json_lines(
    lines: DataFrame, schema: str, required: str, keys: Mapping[str, str] | None = None
) -> ParseResult:
    """Parse the ``line`` column as JSON. ``keys`` maps column names to JSON keys where they differ.

    Lines that are not a single JSON object with a valid ``required`` column are quarantined with
    all columns of ``lines`` and a ``reason``. For duplicate keys, the last value is used.
    """
    fields = {
        (keys or {}).get(field.name, field.name): field
        for field in StructType.fromDDL(schema)
    }
    variant_ddl = ", ".join(f"{quote(key)}: variant" for key in fields)
    columns = {
        field.name: _cast_if_compatible(F.col("_object")[key], field.dataType)
        for key, field in fields.items()
    }
    reason = (
        when(btrim("line", lit(JSON_WHITESPACE)) == "", "blank")
        .when(isnull("_object"), "not a JSON object")
        .otherwise(f"no valid {required}")
    )
    rejection = struct(*map(col, lines.columns), reason.alias("reason"))
    # Parsing is expensive, so checkpoint it once and reuse it for both outputs.
    with allow_duplicate_keys(lines.sparkSession):
        parsed_df = checkpoint(
            with_parsed_object(lines, f"struct<{variant_ddl}>").select(
                *(value.alias(name) for name, value in columns.items()),
                when(columns[required].isNull(), rejection).alias("_rejection"),
            )
        )
    return ParseResult(
        rows=parsed_df.filter(isnull("_rejection")).drop("_rejection"),
        quarantine=parsed_df.filter(isnotnull("_rejection")).select("_rejection.*"),
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Infer the type and count the occurrences of each top-level JSON ``field`` in ``line``.

    ``kinds`` is the number of distinct JSON types among a field's non-null values. Mixed integers
    and decimals are inferred as 'double'. Other mixed types and all-null fields become 'string'.
    """
    with allow_duplicate_keys(lines.sparkSession):
        parsed_df = with_parsed_object(lines, "map<string, variant>")
        entries = parsed_df.select(explode_outer("_object").alias("field", "value"))
        grouped = entries.groupBy("field", schema_of_variant("value").alias("type"))
        type_counts = checkpoint(grouped.count())
    json_type = to_json_type("type")
    num_types = size(collect_set(json_type))
    inferred_type = (
        when(num_types == 1, F.max(json_type))
        .when(bool_and(json_type.isin(COMPATIBLE_JSON_TYPES["double"])), "double")
        .otherwise("string")
    )
    by_field = type_counts.dropna(subset=["field"]).groupBy("field")
    return by_field.agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("present"),
        F.sum(when(json_type.isNull(), 0).otherwise(F.col("count"))).alias("non_null"),
        num_types.alias("kinds"),
    )


def to_json_type(variant_type: str) -> Column:
    """Map a column of variant type names to JSON types, returning null for JSON null."""
    return coalesce(
        *(
            when(F.col(variant_type).startswith(prefix), VARIANT_TO_JSON_TYPE[prefix])
            for prefix in VARIANT_TO_JSON_TYPE
        )
    )


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow duplicate JSON keys, which Spark rejects by default."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_object(lines: DataFrame, object_type: str) -> DataFrame:
    """Add an ``_object`` column, which is null unless the line is exactly one JSON object.

    The parser stops after the first value, so lines are wrapped in brackets to make trailing
    content a parse error.
    """
    json_array = try_parse_json(concat(lit("["), "line", lit("]")))
    ends_with_brace = btrim("line", lit(JSON_WHITESPACE)).endswith("}")
    single_object = when((size("_object") == 1) & ends_with_brace, get("_object", 0))
    array_df = lines.withColumn("_object", json_array.try_cast(f"array<{object_type}>"))
    return array_df.withColumn("_object", single_object)


def _cast_if_compatible(value: Column, data_type: DataType) -> Column:
    accepted_types = COMPATIBLE_JSON_TYPES[data_type.simpleString()]
    actual_type = schema_of_variant(value)
    matches = (
        actual_type.startswith(prefix)
        for prefix, json_type in VARIANT_TO_JSON_TYPE.items()
        if json_type in accepted_types
    )
    return when(reduce(operator.or_, matches), value.try_cast(data_type))
