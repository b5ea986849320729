"""Ingestion and reporting jobs for the device fleet's raw JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulyst.operators.grouping import distinct_counts
from tabulyst.operators.profile import shape
from tabulyst.operators.table import materialize, sql
from tabulyst.plans.devices.readings import (
    JSON_KEYS,
    READING_SCHEMA,
    has_flat_battery,
    in_alarm,
    is_mac_device,
    is_sensor_pad,
)
from tabulyst.sources.json_inference import profile_fields, read_json_inferring_schema
from tabulyst.sources.json_lines import discover_schema, read_json
from tabulyst.sources.sinks import publish_tables
from tabulyst.sources.tables import ParseResult, read_table
from tabulyst.support.parallel import ensure_min_partitions


def read_feed(spark: SparkSession, path: str) -> ParseResult:
    """Parse JSON Lines into typed readings, quarantining lines without an integer device ID."""
    return read_json(spark, path, READING_SCHEMA, required="device_id", keys=JSON_KEYS)


def ingest_device_json(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON Lines files into a typed table of readings.

    Publishes and returns ``readings``. Invalid lines are published as ``quarantine``.
    """
    feed = read_feed(spark, path)
    return publish_tables(
        {"readings": feed.rows, "quarantine": feed.quarantine}, output_dir
    )["readings"]


def report_device_fleet(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct devices per country from JSON Lines files.

    Includes counts of devices in alarm, with a flat battery, and by hardware type. Publishes the
    ``fleet`` report and ``line_counts``. The readings remain queryable through the temporary view
    ``fleet_readings``.
    """
    feed = read_feed(spark, path)
    readings = sql(spark, "TABLE fleet_readings", fleet_readings=feed.rows)
    conditions = {
        "devices": lit(True),
        "red_devices": in_alarm(),
        "flat_battery_devices": has_flat_battery(),
        "sensor_pads": is_sensor_pad(),
        "mac_devices": is_mac_device(),
    }
    fleet_counts = distinct_counts(readings, ["cca3"], "device_id", conditions)
    tables = {
        "fleet": fleet_counts.withColumnRenamed("rows", "readings"),
        "line_counts": feed.counts(),
    }
    return publish_tables(tables, output_dir)["fleet"]


def report_device_feed(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the schema of JSON Lines files and profile every field, including nested fields.

    Numeric fields are correlated with the battery level. Publishes ``fields``, ``line_counts`` and
    the ``shape`` of the typed table, which stays cached as the temporary view ``device_feed``.
    """
    feed, schema = read_json_inferring_schema(spark, path)
    messages = sql(spark, "TABLE device_feed", device_feed=materialize(feed.rows))
    field_stats = profile_fields(messages, schema, "battery_level")
    tables = {
        "fields": field_stats.withColumnRenamed("correlation", "battery_correlation"),
        "line_counts": feed.counts(),
        "shape": shape(messages),
    }
    return publish_tables(tables, output_dir)["fields"]


def device_json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the raw feed's schema, showing which fields are sparse or have mixed types."""
    return discover_schema(
        ensure_min_partitions(
            read_table(spark, data_dir, "device_lines").select("line")
        )
    )
