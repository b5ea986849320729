from collections import Counter

import pytest

from tabulyst.plans import devices
from tabulyst.plans.devices.readings import read_readings
from tests.comparison import assert_same_table, rows, run_sql

# Synthetic messages; the last two are intentionally invalid.
DEVICE_JSON_LINES = """\
{"device_id": 1, "device_name": "sensor-pad-1", "cca3": "AAA", "lcd": "red", "temp": 20}
{"device_id": 1, "device_name": "sensor-pad-1", "cca3": "AAA", "battery_level": 0}
{"device_id": 2, "device_name": "Device-Mac-2", "battery_level": 0.0, "lcd": "RED"}
{"device_id": 3, "cca3": "AA
{"cca3": "AAA"}
"""


@pytest.fixture
def feed_path(tmp_path):
    path = tmp_path / "feed.json"
    path.write_text(DEVICE_JSON_LINES)
    return str(path)


def test_fleet_report_counts_distinct_devices(spark, feed_path, output_dir, report):
    fleet_df = devices.report_device_fleet(spark, feed_path, output_dir)
    assert rows(fleet_df) == [(None, 1, 1, 0, 0, 0, 0), ("AAA", 2, 1, 1, 1, 1, 0)]
    assert report("line_counts").values.tolist() == [[5, 3, 2]]
    assert rows(spark.sql("SELECT max(temperature) FROM fleet_readings")) == [(20,)]


def test_json_ingest_is_idempotent(spark, feed_path, output_dir, report):
    first, second = (
        rows(devices.ingest_device_json(spark, feed_path, output_dir)) for _ in "12"
    )
    assert first == second
    assert (len(report("readings")), len(report("quarantine"))) == (3, 2)


def test_approx_device_counts_are_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = """
        SELECT cca3, lcd, count(*) AS readings, count(DISTINCT device_id) AS devices
        FROM device_readings GROUP BY ALL
    """
    approx_df = devices.device_counts_approx(spark, odd_dir)
    assert_same_table(approx_df.toArrow(), run_sql(exact_sql, odd_dir))


def test_sample_contains_about_80_percent_of_readings(spark, odd_dir):
    sample_df = devices.device_reading_sample(spark, odd_dir)
    sample_counts = Counter(sample_df.collect())
    source_counts = Counter(
        read_readings(spark, odd_dir).select(sample_df.columns).collect()
    )
    [(most_common_row, frequency)] = source_counts.most_common(1)
    assert sample_counts <= source_counts
    assert sample_counts.total() == pytest.approx(0.8 * source_counts.total(), rel=0.05)
    assert sample_counts[most_common_row] == pytest.approx(0.8 * frequency, rel=0.1)


def test_charged_readings_are_sorted_by_co2(spark, odd_dir):
    levels = devices.device_charged_readings_by_co2(spark, odd_dir).toPandas().c02_level
    assert levels.fillna(levels.max()).is_monotonic_increasing
