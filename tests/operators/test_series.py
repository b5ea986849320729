import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tabulyst.operators import series
from tests.comparison import rows

SCHEMA = "key string, ts timestamp_ntz, v double"
QUARTER_HOURS = series.Series("key", "ts", "v")
SIX_HOURS = series.Series("key", "ts", "v", step_minutes=360)


@pytest.fixture
def readings(frame):
    def build_readings(*records):
        return frame(
            [(key, datetime.fromisoformat(ts), v) for key, ts, v in records], SCHEMA
        )

    return build_readings


def test_new_year_midnight_belongs_to_previous_year(readings):
    df = readings(("a", "2014-01-01 00:00", 0.0), ("a", "2014-01-01 00:15", math.nan))
    expected = [(2013, 1 / 96, 1, 1), (2014, 1 / 96, 1, 0)]
    assert rows(series.yearly_coverage(df, QUARTER_HOURS)) == expected
    assert df.filter(QUARTER_HOURS.in_years(2013, 2013)).count() == 1


def test_time_slice_bounds_are_inclusive(readings):
    df = readings(*(("a", f"2013-03-31 0{hour}:30", 1.0) for hour in range(4)))
    start = datetime(2013, 3, 31, 1, 30)
    end = datetime(2013, 3, 31, 2, 30)
    assert rows(series.time_slice(df, "ts", start, end).select("ts")) == [
        (start,),
        (end,),
    ]


def test_series_summing_to_zero_is_dropped_as_idle(readings):
    df = readings(
        *(("cancels", "2013-05-01 06:00", v) for v in (0.1, 0.2, -0.3)),
        ("cancels", "2014-05-01 06:00", 5.0),
        ("unknown", "2013-05-01 06:00", None),
    )
    filtered_df = series.drop_idle_series(
        df, QUARTER_HOURS, QUARTER_HOURS.in_years(2013, 2013)
    )
    assert rows(filtered_df.select("key")) == [("unknown",)]


def test_gaps_and_unaligned_timestamps_do_not_shift_daily_curves(readings):
    df = readings(
        ("a", "2013-01-01 06:00", 1.0),
        ("a", "2013-01-01 06:00", 3.0),
        ("a", "2013-01-01 12:00:00.000001", 9.0),
        ("a", "2013-01-01 18:00", math.inf),
        ("a", "2013-01-02 00:00", 4.0),
    )
    expected = [("a", date(2013, 1, 1), [2, None, None, 4], 2, 3, 1)]
    assert rows(series.daily_curves(df, SIX_HOURS)) == expected


def test_profiles_start_at_midnight_and_have_unit_mean(readings):
    df = readings(
        ("a", "2013-01-01 06:00", 1.0),
        ("a", "2013-01-02 06:00", 3.0),
        ("a", "2013-01-02 00:00", 6.0),
    )
    profile = series.average_profiles(df, SIX_HOURS, lit(True)).first()
    assert (profile.idle, profile.level, profile.readings) == (False, 4, [1, 2, 0, 0])
    assert profile.profile == [1.5, 0.5, None, None]


def test_calendar(spark):
    days = rows(series.calendar(spark, date(2012, 2, 28), date(2012, 3, 1)))
    assert days[1] == (
        date(2012, 2, 29),
        "wed-2012-02-29",
        "Wednesday",
        "February",
        2012,
        "Winter",
    )
    assert len(days) == 3


def test_normalization_and_chunking(readings):
    df = readings(*(("a", f"2013-01-01 0{hour}:00", float(hour)) for hour in (3, 1, 2)))
    scaled = series.normalize_by_mean(df, ["key"], "v", "scaled")
    assert rows(scaled.select("scaled")) == [(0.5,), (1,), (1.5,)]
    chunks = series.chunk_series(df, QUARTER_HOURS, 2)
    assert rows(chunks.select("chunk", "values")) == [(0, [1, 2]), (1, [3])]
