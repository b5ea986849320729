"""Exploratory analysis of the stored sensor readings.

Strings are compared exactly, and rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
)

from tabulyst.operators.bins import pair_density
from tabulyst.operators.correlation import correlate_with
from tabulyst.operators.grouping import (
    approx_distinct_counts,
    distinct_values,
    top_groups,
)
from tabulyst.operators.joins import semi_join
from tabulyst.operators.ordering import rank_with_duplicates, sort_rows
from tabulyst.operators.profile import describe_all
from tabulyst.operators.splits import sample_fraction
from tabulyst.operators.table import filter_like, filter_rows, map_rows, select_columns
from tabulyst.plans.devices.readings import (
    HIGH_CO2_THRESHOLD,
    HOT_TEMP_THRESHOLD,
    HIGH_HUMIDITY_THRESHOLD,
    SENSOR_COLUMNS,
    WARM_TEMP_THRESHOLD,
    HIGH_BATTERY_THRESHOLD,
    has_flat_battery,
    in_alarm,
    is_mac_device,
    read_readings,
)

TOP_COUNTRIES = 100
TOP_MAC_COUNTRIES = 5
SAMPLE_FRACTION = 0.8
SEED = 42


def device_hot_humid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above both the hot-temperature and high-humidity thresholds."""
    readings = read_readings(spark, data_dir)
    hot_humid_readings = filter_rows(
        readings,
        col("temperature") > HOT_TEMP_THRESHOLD,
        col("humidity") > HIGH_HUMIDITY_THRESHOLD,
    )
    return hot_humid_readings.select(
        "device_id", "device_name", "cca3", "temperature", "humidity", "ts_ms"
    )


def device_warm_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and humidity per country for readings above the warm threshold."""
    warm_readings = read_readings(spark, data_dir).filter(
        col("temperature") > WARM_TEMP_THRESHOLD
    )
    measurements = map_rows(
        warm_readings, cca3="cca3", degrees="temperature", percent="humidity"
    )
    return measurements.groupBy("cca3").agg(
        count("*").alias("readings"),
        avg("degrees").alias("mean_temperature"),
        avg("percent").alias("mean_humidity"),
    )


def device_alarm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings of devices that were ever in alarm, to drill down into alarm counts."""
    readings = read_readings(spark, data_dir)
    alarm_device_ids = distinct_values(readings.filter(in_alarm()), "device_id")
    output_columns = [
        "device_id",
        "device_name",
        "cca3",
        "ts_ms",
        "temperature",
        "c02_level",
        "lcd",
    ]
    return semi_join(
        select_columns(readings, output_columns), alarm_device_ids, "device_id"
    )


def device_co2_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-CO2 readings by CO2 level in descending order."""
    high_co2_readings = read_readings(spark, data_dir).filter(
        col("c02_level") > HIGH_CO2_THRESHOLD
    )
    order_by = [desc("c02_level"), asc_nulls_last("cca3"), asc_nulls_last("device_id")]
    return rank_with_duplicates(
        high_co2_readings.select("cca3", "device_id", "c02_level"), order_by
    )


def device_charged_readings_by_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a high battery level, which are the most reliable, sorted by CO2."""
    high_battery_readings = read_readings(spark, data_dir).filter(
        col("battery_level") > HIGH_BATTERY_THRESHOLD
    )
    return sort_rows(
        high_battery_readings.select(
            "c02_level", "device_name", "battery_level", "ts_ms"
        ),
        ["c02_level", "device_name", "ts_ms"],
    )


def device_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by distinct device count: overall, in alarm, flat battery, MAC-addressed."""
    conditions = {
        "all": lit(True),
        "red": in_alarm(),
        "flat_battery": has_flat_battery(),
        "mac": is_mac_device(),
    }
    readings = read_readings(spark, data_dir)
    rankings = top_groups(readings, "cca3", "device_id", conditions, TOP_COUNTRIES)
    within_rank_limit = (col("ranking") != "mac") | (col("place") <= TOP_MAC_COUNTRIES)
    return rankings.filter(within_rank_limit).withColumnRenamed("distinct", "devices")


def device_lcd_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per LCD colour."""
    readings = read_readings(spark, data_dir)
    return readings.groupBy("lcd").agg(count_distinct("device_id").alias("devices"))


def device_sensor_pad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sensor pads per country name."""
    sensor_pad_readings = filter_like(
        read_readings(spark, data_dir), "device_name", "%sensor-pad%"
    )
    return sensor_pad_readings.groupBy("cn").agg(
        count_distinct("device_id").alias("sensor_pads")
    )


def device_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct device counts per country and LCD colour.

    Intended for fleets too large to count exactly.
    """
    readings = read_readings(spark, data_dir)
    counts = approx_distinct_counts(readings, ["cca3", "lcd"], "device_id")
    return counts.withColumnsRenamed({"rows": "readings", "distinct": "devices"})


def device_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all columns, including string columns."""
    return describe_all(read_readings(spark, data_dir))


def device_sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate CO2 level and battery level with every numeric column."""
    numeric_df = select_columns(read_readings(spark, data_dir), numeric_only=True)
    return correlate_with(
        numeric_df, ["c02_level", "battery_level"], numeric_df.columns
    )


def device_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a scatter matrix of the four sensor columns as pairwise 10x10 histograms."""
    density = pair_density(read_readings(spark, data_dir), SENSOR_COLUMNS, bins=10)
    return density.withColumnRenamed("rows", "readings")


def device_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80% sample of the sensor values, without replacement."""
    sensor_values = read_readings(spark, data_dir).select(
        "device_id", "ts_ms", *SENSOR_COLUMNS
    )
    return sample_fraction(sensor_values, SAMPLE_FRACTION, SEED)
