"""Streaming jobs that incrementally update the fleet monitoring tables.

The ``maintain_*`` functions take any stream of readings and a directory to resume from. No
watermark is set, because late readings must never be dropped. The jobs replay the stored readings
through these functions; rerunning with the same ``output_dir`` resumes from the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from tabulyst.operators.table import union_by_name, wide_to_long
from tabulyst.plans.devices.readings import (
    HIGH_CO2_THRESHOLD,
    READING_SCHEMA,
    TABLE,
    has_flat_battery,
    in_alarm,
)
from tabulyst.sources.tables import table_path
from tabulyst.streaming import distinct_rows, maintain_aggregate, replay, upsert_stream
from tabulyst.support.storage import new_output_path

HOUR_MS = 3_600_000


def maintain_country_counts(readings: DataFrame, folder: str) -> DataFrame:
    """Maintain per-country reading counts and distinct device counts (all, alarm, flat battery)."""
    conditions = {
        "devices": lit(True),
        "red_devices": in_alarm(),
        "flat_battery_devices": has_flat_battery(),
    }
    readings_with_id = readings.dropna(subset=["device_id"])
    device_flags = wide_to_long(
        readings_with_id, conditions, "counter", "met", keep=["cca3", "device_id"]
    )
    increments = union_by_name(
        distinct_rows(device_flags.filter("met").drop("met")),
        readings.select("cca3", lit("readings").alias("counter")),
    )
    counter_names = ["readings", *conditions]
    count_exprs = (
        count_if(col("counter") == name).alias(name) for name in counter_names
    )
    return maintain_aggregate(
        increments.groupBy("cca3").agg(*count_exprs), ["cca3"], folder
    )


def maintain_hourly_alarms(readings: DataFrame, folder: str) -> DataFrame:
    """Deduplicate readings and maintain high-CO2 and alarm counts per event hour and country."""
    deduplicated = distinct_rows(readings.dropna(subset=["device_id", "ts_ms"]))
    event_hour = (col("ts_ms") - pmod("ts_ms", lit(HOUR_MS))).alias("hour_ms")
    hourly_stats = deduplicated.groupBy(event_hour, "cca3").agg(
        count("*").alias("readings"),
        count_if(col("c02_level") > HIGH_CO2_THRESHOLD).alias("high_co2"),
        count_if(in_alarm()).alias("red"),
        F.max("c02_level").alias("max_co2"),
    )
    return maintain_aggregate(hourly_stats, ["hour_ms", "cca3"], folder)


def maintain_latest_state(readings: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest reading for each device.

    Other columns break timestamp ties, so the result does not depend on arrival order.
    """
    valid_readings = readings.dropna(subset=["device_id", "ts_ms"])
    states = valid_readings.select(
        "device_id", "ts_ms", "cca3", "lcd", "battery_level", "c02_level"
    )
    states = states.withColumn("needs_battery", has_flat_battery().eqNullSafe(True))
    order_by = ["ts_ms", "c02_level", "battery_level", "lcd", "cca3"]
    return upsert_stream(states, ["device_id"], order_by, folder)


def device_stream_country_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored readings into distinct device counts per country."""
    return _backfill(maintain_country_counts, spark, data_dir, output_dir)


def device_stream_hourly_alarms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored readings into alarm counts per hour and country."""
    return _backfill(maintain_hourly_alarms, spark, data_dir, output_dir)


def device_stream_latest_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored readings into each device's latest state, flagging flat batteries."""
    return _backfill(maintain_latest_state, spark, data_dir, output_dir)


def _backfill(
    maintain_fn: Callable[[DataFrame, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    folder = output_dir or new_output_path(spark, "monitoring")
    return maintain_fn(
        replay(spark, table_path(data_dir, TABLE), READING_SCHEMA, folder), folder
    )
