"""Readers for input tables, and the result type for parsing raw input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit


class ParseResult(NamedTuple):
    """Successfully parsed ``rows`` and a ``quarantine`` of rejected records."""

    rows: DataFrame
    quarantine: DataFrame

    def counts(self) -> DataFrame:
        """Return one row with the ``read``, ``used`` and ``skipped`` record counts."""
        valid_df = self.rows.select(lit(True).alias("used"))
        return valid_df.union(self.quarantine.select(lit(False))).agg(
            count("*").alias("read"),
            count_if("used").alias("used"),
            count_if(~col("used")).alias("skipped"),
        )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
