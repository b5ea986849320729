import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tabulyst.functions import arrays, categories, dates, numeric, randomness, text


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates an expression over column ``v``, preserving input order."""

    def evaluate(expression, data_type, values):
        return [
            row[0]
            for row in frame(zip(values), f"v {data_type}").select(expression).collect()
        ]

    return evaluate


def test_finite_or_null_replaces_nan_and_infinity_with_null(apply):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(numeric.finite_or_null("v"), "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_scaling_truncates_toward_zero_after_multiplying_as_doubles(apply):
    values = [4.02, 1.005, -1.0005, 1e300, math.nan]
    expected = [math.trunc(4.02 * 1000), math.trunc(1.005 * 1000), -1000, 1e303, None]
    assert apply(numeric.scale_and_truncate("v", 1000), "double", values) == expected


def test_relative_loss_is_null_for_zero_base(apply):
    assert apply(numeric.relative_loss("v", lit(3)), "int", [4, 0]) == [0.25, None]


def test_within_tolerance_rounds_half_away_from_zero_and_includes_bounds(apply):
    in_tolerance = numeric.within_tolerance("v", lit(1000), 200)
    assert apply(in_tolerance, "double", [1200.4, 1200.5, 799.5, 799.4]) == [1, 0, 1, 0]


def test_cut_uses_half_open_intervals(apply):
    edges = [0, 10, 20]
    labels = ["low", "high"]
    values = [-1, 0, 10, 20, None]
    left, right = (
        categories.cut("v", edges, labels, closed) for closed in (False, True)
    )
    assert apply(left, "int", values) == [None, "low", "high", None, None]
    assert apply(right, "int", values) == [None, None, "low", "high", None]


def test_categories_match_exactly(apply):
    values = ["b", "B", "b ", None]
    rank = categories.ordinal_rank("v", ["a", "b"])
    assert apply(rank, "string", values) == [2, None, None, None]
    assert apply(categories.indicator("v", "b"), "string", values) == [1, 0, 0, 0]


def test_label_when_returns_null_for_null_condition(apply):
    label = categories.label_when(col("v") < 5, "old", "new")
    assert apply(label, "int", [4, 5, None]) == ["old", "new", None]


def test_decimals_are_parsed_strictly(apply):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "-2.": -2.0, "3E2": 300.0}
    invalid = [
        "",
        "NA",
        "NaN",
        "Infinity",
        "0,31",
        "1f",
        "1\n",
        "\t1",
        "1e999",
        "0x10",
        None,
    ]
    parsed = apply(text.parse_decimal("v"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal_comma_allows_at_most_one_separator(apply):
    values = ["2,5", "-2.5", "7", "1.044,5", ",5", "ERR"]
    assert apply(text.parse_decimal_comma("v"), "string", values) == [
        2.5,
        -2.5,
        7,
        *[None] * 3,
    ]


def test_parse_spreadsheet_integer_returns_null_for_malformed_or_out_of_range_values(
    apply,
):
    values = [" 12.0 ", "-3", "12.5", "12.00", "+1", "2147483648", "#N/A"]
    assert apply(text.parse_spreadsheet_integer("v", "int"), "string", values) == [
        12,
        -3,
        *[None] * 5,
    ]


def test_parse_local_timestamp_requires_valid_zero_padded_timestamps(apply):
    invalid = ["2013-02-30 00:00:00", "2013-3-1 00:00:00", "2013-03-01 24:00:00"]
    values = ["2013-03-31 01:30:00", *invalid]
    expected = [datetime(2013, 3, 31, 1, 30), None, None, None]
    assert apply(text.parse_local_timestamp("v"), "string", values) == expected


def test_sanitize_feature_name(apply):
    assert apply(text.sanitize_feature_name("v"), "string", ["Four-Door Car"]) == [
        "Four_DoorCar"
    ]


def test_seasons_start_in_december(apply):
    days = [date(2013, month, 1) for month in (12, 2, 3, 6, 11)]
    expected = ["Winter", "Winter", "Spring", "Summer", "Autumn"]
    assert apply(dates.season("v"), "date", days) == expected


def test_day_labels_round_trip(apply):
    day = date(2013, 1, 1)
    assert apply(dates.day_label("v"), "date", [day]) == ["tue-2013-01-01"]
    assert apply(dates.parse_date_label("v"), "string", ["tue-2013-01-01", "x"]) == [
        day,
        None,
    ]


def test_time_of_day_ignores_daylight_saving(apply):
    lisbon_dst_gap_ts = datetime(2013, 3, 31, 1, 15, 9)
    assert apply(dates.time_of_day("v"), "timestamp_ntz", [lisbon_dst_gap_ts]) == [
        "01:15:09"
    ]


def test_array_statistics_skip_nulls(apply):
    values = [[1.0, None, 3.0], [None], []]
    assert apply(arrays.array_mean("v"), "array<double>", values) == [2, None, None]
    assert apply(arrays.array_std("v"), "array<double>", values) == [1, None, None]


def test_squared_distance(apply):
    assert apply(arrays.squared_distance("v", lit([0, 0])), "array<int>", [[3, 4]]) == [
        25
    ]


def test_is_complete_and_reshape(apply):
    images = [[1, 2, 3, 4], [1, 2, 3], [1, None, 3, 4], None]
    assert apply(arrays.is_complete("v", 4), "array<int>", images) == [
        True,
        False,
        False,
        False,
    ]
    assert apply(arrays.reshape("v", 2, 2), "array<int>", images[:1]) == [
        [[1, 2], [3, 4]]
    ]


def test_portable_random_key_matches_md5_sort_order(apply):
    ids = range(500)
    keys = apply(randomness.portable_random_key("v", 42), "bigint", ids)
    ids_by_digest = sorted(
        ids, key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest()
    )
    assert sorted(ids, key=keys.__getitem__) == ids_by_digest


def test_random_fractions_are_uniform_and_depend_on_the_seed(apply):
    first, second = (
        apply(randomness.random_fraction("v", seed=seed), "bigint", range(4000))
        for seed in (1, 2)
    )
    assert 0 <= min(first) and max(first) < 1
    assert sum(first) / 4000 == pytest.approx(0.5, abs=0.02)
    assert sum(a < b for a, b in zip(first, second, strict=True)) == pytest.approx(
        2000, abs=120
    )
