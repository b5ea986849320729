"""Test data preparation jobs on small synthetic inputs against hand-computed results."""

from datetime import datetime, timedelta
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulyst.plans import all_jobs
from tabulyst.plans.claims.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabulyst.plans.credit.accounts import FEATURES
from tests.comparison import rows


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Run a job on one input table. Omitted columns use ``defaults``, falling back to null."""

    def run_job(job_name, table, columns, data, **defaults):
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in data
        ]
        schema = pq.read_schema(f"{tiny_dir}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
        )
        return all_jobs()[job_name](spark, str(tmp_path))

    return run_job


def test_claims_require_categorical_and_numeric_columns_but_not_customer_code(run):
    claims = [
        (1, "c", "F", 0.0),
        (2, None, "", 0.0),
        (3, "c", None, 0.0),
        (4, "c", "F", None),
    ]
    defaults = dict.fromkeys(CATEGORICAL_COLUMNS, "level") | dict.fromkeys(
        NUMERIC_COLUMNS, 1
    )
    columns = "claim_id customer_code gender income"
    result = run(
        "claim_incomplete_rows", "insurance_claims", columns, claims, **defaults
    )
    assert rows(result.select("claim_id")) == [(3,), (4,)]


def test_claims_are_label_encoded_in_code_point_order_and_min_max_scaled(run):
    columns = "claim_id location_code employment_status vehicle_class monthly_premium_auto income"
    claims = [
        (1, "b", None, "x", 10.0, 5.0),
        (2, "B", "e", "x", 20.0, 5.0),
        (3, " b", "e", None, float("nan"), None),
        (4, "b", "E", "x", 50.0, 5.0),
    ]
    assert rows(
        run("claim_label_encode_scale", "insurance_claims", columns, claims)
    ) == [
        (1, 2, None, 0, 0, 0),
        (2, 1, 1, 0, 0.25, 0),
        (3, 0, 1, None, None, None),
        (4, 2, 0, 0, 1, 0),
    ]


def test_feature_encoding_is_fitted_on_labeled_accounts_only(run):
    columns = "account_id sex limit_bal age default_next_month"
    accounts = [
        (1, 1, 100, 30, 0),
        (2, 2, 300, 30, 1),
        (3, 9, 500, 30, None),
        (4, 3, 0, None, 1),
    ]
    defaults = dict.fromkeys(FEATURES, 1)
    single_level_dummies = [1] * 8
    scaled_constants = [0] * 13
    assert rows(
        run("credit_feature_matrix", "credit_accounts", columns, accounts, **defaults)
    ) == [
        (1, 0, [1, 0, *single_level_dummies, 0, *scaled_constants]),
        (2, 1, [0, 1, *single_level_dummies, 1, *scaled_constants]),
        (3, None, [0, 0, *single_level_dummies, 2, *scaled_constants]),
    ]


def test_sheet_ingest_maps_columns_by_header_and_requires_integers(run):
    other_features = ["-2"] * (len(FEATURES) - 1)
    sheet = [
        ["banner"],
        ["default payment next month", " Id ", *map(str.upper, FEATURES)],
        ["1", "40", " 7.0 ", *other_features],
        ["1", "41", "7.5", *other_features],
        ["1", "42", "3000000000", *other_features],
        ["1", "43", "7"],
        ["0", "40", "8", *other_features],
    ]
    data = enumerate(sheet)
    typed_df = run(
        "credit_sheet_ingest", "credit_sheet_rows", "row_id cells", data, sheet_name="s"
    )
    result = typed_df.select(
        "row_id", "account_id", "limit_bal", "age", "default_next_month"
    )
    assert rows(result) == [(2, 40, 7, -2, 1), (6, 40, 8, -2, 0)]


def test_calendar_breakdown_handles_year_boundary_and_drops_incomplete_days(run):
    readings = [
        (meter_id, datetime(2013, 12, 31) + timedelta(minutes=15 * (interval + 1)), kw)
        for meter_id, kw, num_intervals in [(1, 2.0, 96), (2, 4.0, 96), (3, 99.0, 95)]
        for interval in range(num_intervals)
    ]
    result = run(
        "load_calendar_breakdown",
        "load_readings",
        "meter_id ts kw",
        readings,
        client="a",
    )
    assert rows(result) == [
        (2013, "Winter", "Tuesday", 2, pytest.approx(3), pytest.approx(1))
    ]
