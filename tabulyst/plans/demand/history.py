"""Profiling and filtering of historical demand readings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from tabulyst.functions.numeric import finite_or_null, is_finite
from tabulyst.operators.quantiles import summarize, summarize_approximately
from tabulyst.operators.series import (
    calendar,
    drop_idle_series,
    head_tail_readings,
    idle_series,
    time_slice,
    yearly_coverage,
)
from tabulyst.plans.demand.readings import (
    CLIENT_SERIES,
    FIRST_YEAR,
    LAST_YEAR,
    METER_SERIES,
    read_readings,
)
from tabulyst.sources.sinks import publish_tables

# The first two days of 2012. Timestamps mark the end of each 15-minute interval.
SLICE_START = datetime(2012, 1, 1, 0, 15)
SLICE_END = datetime(2012, 1, 3)


def load_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for the first two days of 2012."""
    readings = time_slice(read_readings(spark, data_dir), "ts", SLICE_START, SLICE_END)
    return readings.select("meter_id", "client", "ts", finite_or_null("kw").alias("kw"))


def load_first_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings at each client's two earliest and two latest timestamps."""
    head_tail = head_tail_readings(read_readings(spark, data_dir), CLIENT_SERIES, 2)
    return head_tail.select(
        "client", "side", "place", "ts", "readings", col("mean").alias("mean_kw")
    )


def load_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand summary statistics per client, with exact quartiles at any group size."""
    return summarize(read_readings(spark, data_dir), "kw", ["client"])


def load_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand quartiles per year in one pass that shuffles only sketches."""
    readings = read_readings(spark, data_dir).withColumn("year", CLIENT_SERIES.year)
    return summarize_approximately(readings, "kw", ["year"])


def load_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with data and idle clients per year, to help choose the analysis period."""
    coverage = yearly_coverage(read_readings(spark, data_dir), CLIENT_SERIES)
    return coverage.withColumnsRenamed({"series": "clients", "idle": "idle_clients"})


def load_active_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter readings to the analysis period, excluding clients that were idle in its first year.

    Publishes ``readings`` and ``idle_check``, the number of remaining clients with zero mean demand
    over the whole period. Returns a summary of the readings per client and year.
    """
    period_readings = read_readings(spark, data_dir).filter(
        CLIENT_SERIES.in_years(FIRST_YEAR, LAST_YEAR)
    )
    active_readings = drop_idle_series(
        period_readings,
        CLIENT_SERIES,
        during=CLIENT_SERIES.in_years(FIRST_YEAR, FIRST_YEAR),
    )
    idle_check = idle_series(active_readings, CLIENT_SERIES).agg(
        count("*").alias("idle_clients")
    )
    published = publish_tables(
        {"readings": active_readings, "idle_check": idle_check}, output_dir
    )["readings"]
    return published.groupBy("client", CLIENT_SERIES.year.alias("year")).agg(
        count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg(finite_or_null("kw")).alias("mean_kw"),
    )


def load_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily meter counts, reading counts and mean demand to the analysis period's calendar."""
    is_valid_in_period = METER_SERIES.in_years(FIRST_YEAR, LAST_YEAR) & is_finite("kw")
    readings = read_readings(spark, data_dir).filter(is_valid_in_period)
    daily_stats = readings.groupBy(METER_SERIES.day.alias("day")).agg(
        count_distinct("meter_id").alias("meters"),
        count("*").alias("readings"),
        avg("kw").alias("mean_kw"),
    )
    date_spine = calendar(spark, date(FIRST_YEAR, 1, 1), date(LAST_YEAR, 12, 31))
    return date_spine.join(daily_stats, "day", "left").fillna(0, ["meters", "readings"])
