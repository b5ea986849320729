"""Schema, thresholds and filter predicates for sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulyst.sources.tables import read_table

TABLE = "device_readings"
READING_SCHEMA = (
    "device_id bigint, device_name string, ip string, cca2 string, cca3 string, cn string, "
    "latitude double, longitude double, temp_scale string, temperature bigint, humidity bigint, "
    "battery_level bigint, c02_level bigint, lcd string, ts_ms bigint"
)
# Maps column names to JSON feed keys where the two differ.
JSON_KEYS = {"temp_scale": "scale", "temperature": "temp", "ts_ms": "timestamp"}
SENSOR_COLUMNS = ("battery_level", "c02_level", "humidity", "temperature")

# Thresholds are exclusive: a value must be strictly greater to match.
HIGH_CO2_THRESHOLD = 1400
WARM_TEMP_THRESHOLD = 25
HOT_TEMP_THRESHOLD = 30
HIGH_HUMIDITY_THRESHOLD = 70
HIGH_BATTERY_THRESHOLD = 6


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``device_readings`` table."""
    return read_table(spark, data_dir, TABLE)


def in_alarm() -> Column:
    """Return whether the device is in alarm, indicated by a red LCD."""
    return col("lcd") == "red"


def has_flat_battery() -> Column:
    """Return whether the battery level is zero, meaning the battery needs replacing."""
    return col("battery_level") == 0


def is_sensor_pad() -> Column:
    """Return whether the device name identifies a sensor pad."""
    return col("device_name").contains("sensor-pad")


def is_mac_device() -> Column:
    """Return whether the device name identifies a MAC-addressed device."""
    return col("device_name").contains("device-mac")
