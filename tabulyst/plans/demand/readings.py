"""15-minute electricity demand readings, as time series keyed by client or by meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulyst.operators.series import Series
from tabulyst.sources.tables import read_table

TABLE = "load_readings"
READING_SCHEMA = "meter_id bigint, client string, ts timestamp_ntz, kw double"
CLIENT_SERIES = Series("client", "ts", "kw")
METER_SERIES = Series("meter_id", "ts", "kw")
# Analysis period, chosen because most clients are already connected in these years.
FIRST_YEAR = 2013
LAST_YEAR = 2014
SEED = 0


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``load_readings`` table."""
    return read_table(spark, data_dir, TABLE)
