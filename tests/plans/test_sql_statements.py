import re

import pytest

from tabulyst.plans import all_jobs
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("device_hot_humid_readings", "GreaterThan(humidity,70)", "latitude"),
        ("car_price_pivot", "LessThanOrEqual(kms_driven,90000)", "car_name"),
        ("load_calendar_coverage", "GreaterThanOrEqual(ts,2013-01-01T00:15)", "client"),
        ("load_average_profiles", "LessThan(ts,2015-01-01T00:15)", "meter_id"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, name, pushed, unread
):
    plan = get_physical_plan(all_jobs()[name](spark, tiny_dir))
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.search("ReadSchema: .*", plan)[0]
