"""Sensor fleet jobs: JSON ingestion, exploratory analysis and streaming monitoring."""

from tabulyst.plans.devices.exploration import (
    device_alarm_history,
    device_charged_readings_by_co2,
    device_co2_ranking,
    device_column_summary,
    device_counts_approx,
    device_hot_humid_readings,
    device_lcd_counts,
    device_reading_sample,
    device_scatter_density,
    device_sensor_correlations,
    device_sensor_pad_counts,
    device_top_countries,
    device_warm_country_means,
)
from tabulyst.plans.devices.feed import (
    device_json_schema_discovery,
    ingest_device_json,
    report_device_feed,
    report_device_fleet,
)
from tabulyst.plans.devices.monitoring import (
    device_stream_country_counts,
    device_stream_hourly_alarms,
    device_stream_latest_state,
)

__all__ = [
    "device_alarm_history",
    "device_charged_readings_by_co2",
    "device_co2_ranking",
    "device_column_summary",
    "device_counts_approx",
    "device_hot_humid_readings",
    "device_json_schema_discovery",
    "device_lcd_counts",
    "device_reading_sample",
    "device_scatter_density",
    "device_sensor_correlations",
    "device_sensor_pad_counts",
    "device_stream_country_counts",
    "device_stream_hourly_alarms",
    "device_stream_latest_state",
    "device_top_countries",
    "device_warm_country_means",
    "ingest_device_json",
    "report_device_feed",
    "report_device_fleet",
]
