"""File-based streaming sources."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulyst.sources.sinks import read_parquet_or_empty

MAX_FILES_PER_BATCH = 1000
LISTING_SCHEMA = "path string, length bigint"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    state_dir: str,
    num_batches: int = 3,
) -> DataFrame:
    """Stream an existing table's files in about ``num_batches`` micro-batches, for a backfill.

    Later runs with the same ``state_dir`` pick up newly added files. Spark would silently skip a
    rewritten file, so an error is raised if a known file has changed size.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    _check_files_unchanged(spark, path, f"{state_dir}/known-files")
    parent, name = posixpath.split(path)
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        # The streaming file source accepts a directory or a glob, but not a single file.
        path = posixpath.join(parent, f"{{{name}}}")
    files_per_batch = min(
        max(math.ceil(len(files) / num_batches), 1), MAX_FILES_PER_BATCH
    )
    return file_stream(spark, path, schema, files_per_batch)


def _check_files_unchanged(spark: SparkSession, path: str, manifest_path: str) -> None:
    current_files = spark.read.format("binaryFile").load(path).select("path", "length")
    known_files = read_parquet_or_empty(spark, manifest_path, LISTING_SCHEMA)
    new_files = current_files.join(known_files, ["path", "length"], "left_anti")
    if modified_file := new_files.join(known_files, "path", "left_semi").first():
        raise ValueError(
            f"{modified_file.path} has changed since it was streamed; add new files instead"
        )
    new_files.write.parquet(manifest_path, mode="append")
