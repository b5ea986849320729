"""Ingest claims from CSV files using schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabulyst.operators.profile import column_info
from tabulyst.sources.csv_files import read_csv_inferring_types
from tabulyst.sources.sinks import publish_tables


def ingest_claim_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load CSV files, inferring the column types and cleaning the header names.

    Publishes the typed table as ``claims`` and returns one summary row per column. Headers with
    duplicate names after cleaning are rejected. See ``read_csv`` for ``multiline``.
    """
    typed_df = read_csv_inferring_types(spark, path, multiline=multiline)
    claims = publish_tables({"claims": typed_df}, output_dir)["claims"]
    inferred_type = when(col("data_type") == "bigint", "integer").otherwise(
        col("data_type")
    )
    profile_df = column_info(claims)
    return profile_df.select(
        "position", "column_name", inferred_type.alias("inferred_type"), "present"
    )
