"""Schema inference for JSON Lines files: scan all lines to infer one type per field at any depth.

Spark's built-in inference merges keys that differ only in case, fails on duplicate keys, and
accepts lines with invalid trailing content. This module instead parses each line into a variant
once, then aggregates the value types one nesting level at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regr_sxx,
    regr_sxy,
    regr_syy,
    schema_of_variant,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabulyst.functions.numeric import finite_or_null
from tabulyst.sources.json_lines import (
    to_json_type,
    allow_duplicate_keys,
    read_text_lines,
    with_parsed_object,
)
from tabulyst.sources.tables import ParseResult
from tabulyst.support.small import collect_bounded, small_frame
from tabulyst.support.storage import checkpoint

MAX_FIELDS_PER_LEVEL = 10_000

NUMERIC_TYPES = {"long": LongType(), "double": DoubleType()}
SCALAR_TYPES = {**NUMERIC_TYPES, "string": StringType(), "boolean": BooleanType()}


@dataclass(frozen=True)
class JsonField:
    """A field and its inferred type (``kind``). An array's element is a child with no ``key``."""

    key: str | None
    path: str
    kind: str
    children: tuple[JsonField, ...]

    @property
    def column_names(self) -> list[str]:
        """The child keys, with underscores appended to avoid case-insensitive clashes in Spark."""
        names = {}
        for child in self.children:
            name = child.key
            while name.lower() in names:
                name += "_"
            names[name.lower()] = name
        return list(names.values())

    def data_type(self, exact_keys: bool) -> DataType:
        """Return the Spark type, naming fields by their exact keys or by :attr:`column_names`."""
        child_types = [child.data_type(exact_keys) for child in self.children]
        if self.kind == "struct":
            names = (
                [child.key for child in self.children]
                if exact_keys
                else self.column_names
            )
            return StructType(list(map(StructField, names, child_types)))
        return (
            ArrayType(*child_types) if self.kind == "array" else SCALAR_TYPES[self.kind]
        )

    def descendants(self) -> Iterator[JsonField]:
        """Yield all nested fields in depth-first order."""
        for child in self.children:
            yield child
            yield from child.descendants()


class InferredJson(NamedTuple):
    """The parsed rows and rejected lines (``lines``), along with the inferred ``schema``."""

    lines: ParseResult
    schema: JsonField


def read_json_inferring_schema(spark: SparkSession, path: str) -> InferredJson:
    """Read all lines that are JSON objects and infer a schema. Duplicate keys keep the last value.

    If all non-null values of a field share a type, that type is used. Mixed integer and
    floating-point values widen to double. Any other mix, or an all-null field, falls back to
    string, with non-string values serialised as JSON.
    """
    is_object = schema_of_variant("_object").startswith("OBJECT").eqNullSafe(True)
    masked_columns = {
        "_object": when(is_object, col("_object")),
        "line": when(~is_object, col("line")),
    }
    with allow_duplicate_keys(spark):
        parsed = checkpoint(
            with_parsed_object(read_text_lines(spark, path), "variant").withColumns(
                masked_columns
            )
        )
    objects = parsed.select(col("_object").alias("value")).filter(isnotnull("value"))
    schema = _infer_schema(objects)
    record = col("value").cast(schema.data_type(True)).cast(schema.data_type(False))
    typed_df = objects.select(explode(array(record)).alias("record")).select("record.*")
    return InferredJson(
        ParseResult(typed_df, parsed.filter(isnull("_object")).drop("_object")), schema
    )


def profile_fields(df: DataFrame, schema: JsonField, target: str) -> DataFrame:
    """Return the type, non-null count (``present``) and statistics for each field ``path``.

    Numeric statistics use finite values only; string fields report their min and max.
    ``correlation`` is computed between each numeric field outside an array and the top-level
    ``target`` field, provided the target is also numeric.
    """
    fields = list(schema.descendants())
    record = col("record")
    field_indices = {id(field): index for index, field in enumerate(fields)}
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    target_columns = (
        finite_or_null(record[name].cast("double"))
        for field, name in zip(schema.children, schema.column_names, strict=True)
        if field.key == target and field.kind in NUMERIC_TYPES
    )

    def flatten_field(field: JsonField, value: Column, target_value: Column) -> Column:
        """Return an array with one entry for the value and one for each nested value."""
        entry = struct(
            lit(field_indices.get(id(field), -1)).alias("field"),
            value.isNotNull().alias("present"),
            (
                finite_or_null(value.cast("double"))
                if field.kind in NUMERIC_TYPES
                else null_double
            ).alias("number"),
            (value if field.kind == "string" else null_string).alias("text"),
            target_value.alias("other"),
        )
        if field.kind == "array":
            element_entries = transform(
                value,
                lambda element: flatten_field(*field.children, element, null_double),
            )
            child_entries = [coalesce(flatten(element_entries), array())]
        else:
            named_children = zip(field.children, field.column_names, strict=True)
            child_entries = [
                flatten_field(child, value[name], target_value)
                for child, name in named_children
            ]
        return concat(array(entry), *child_entries)

    entries = flatten_field(schema, record, next(target_columns, null_double))
    corr_denominator = sqrt(regr_sxx("number", "other")) * sqrt(
        regr_syy("number", "other")
    )
    field_stats = (
        df.select(struct("*").alias("record"))
        .select(inline_outer(entries))
        .groupBy("field")
        .agg(
            count_if("present").alias("present"),
            avg("number").alias("mean"),
            stddev_samp("number").alias("stddev"),
            F.min("number").alias("minimum"),
            F.max("number").alias("maximum"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
            try_divide(regr_sxy("number", "other"), corr_denominator).alias(
                "correlation"
            ),
        )
    )
    field_rows = [(index, field.path, field.kind) for index, field in enumerate(fields)]
    fields_df = small_frame(
        df.sparkSession, field_rows, "field int, path string, data_type string"
    )
    return (
        fields_df.join(field_stats, "field", "left")
        .drop("field")
        .fillna({"present": 0})
    )


def _infer_schema(objects: DataFrame) -> JsonField:
    """Infer the schema tree one nesting level at a time.

    The ``place`` column holds the key path to a value, with null marking an array element.
    """
    types_by_path, child_paths = {(): "struct"}, defaultdict(list)
    level_df = objects.withColumn("place", array().cast("array<string>"))
    json_type = to_json_type("type")
    parent_paths = {()}
    while parent_paths:
        level_df = _explode_children(level_df)
        variant_types = level_df.select(
            "place", schema_of_variant("value").alias("type")
        ).distinct()
        observed_types = variant_types.groupBy("place").agg(collect_set(json_type))
        level_types = {
            (*key_path, None): []
            for key_path in parent_paths
            if types_by_path[key_path] == "array"
        }
        level_types |= {
            tuple(row[0]): row[1]
            for row in collect_bounded(observed_types, MAX_FIELDS_PER_LEVEL, "fields")
        }
        level_types = {
            key_path: _resolve_common_type(level_types[key_path])
            for key_path in level_types
            if key_path[:-1] in parent_paths
        }
        for key_path in level_types:
            child_paths[key_path[:-1]].append(key_path)
        types_by_path |= level_types
        parent_paths = {
            key_path
            for key_path in level_types
            if level_types[key_path] not in SCALAR_TYPES
        }

    def build_field(key_path: tuple) -> JsonField:
        path = "".join("[]" if key is None else f".{key}" for key in key_path)[1:]
        sorted_paths = sorted(
            child_paths[key_path],
            key=lambda child_path: (child_path[-1] or "").swapcase(),
        )
        return JsonField(
            key_path[-1] if key_path else None,
            path,
            types_by_path[key_path],
            tuple(map(build_field, sorted_paths)),
        )

    return build_field(())


def _explode_children(level_df: DataFrame) -> DataFrame:
    object_entries = map_entries(col("value").try_cast("map<string, variant>"))
    array_entries = transform(
        col("value").try_cast("array<variant>"),
        lambda element: struct(
            lit(None).cast("string").alias("key"), element.alias("value")
        ),
    )
    children_df = level_df.select(
        "place", inline(coalesce(object_entries, array_entries))
    )
    return children_df.select(concat("place", array("key")).alias("place"), "value")


def _resolve_common_type(json_types: list[str]) -> str:
    if len(json_types) == 1:
        return json_types[0]
    return "double" if set(json_types) == set(NUMERIC_TYPES) else "string"
