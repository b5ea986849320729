import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tabulyst.operators import ordering
from tests.comparison import to_sorted_pandas, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events(frame, rng):
    """Generate skewed events with null keys and a hot key spanning several range partitions."""
    groups = rng.choice(["hot", "cold", "rare", None], 400, p=[0.7, 0.15, 0.01, 0.14])
    data = zip(rng.permutation(400), groups, rng.integers(0, 9, 400), strict=True)
    return frame(data, "id bigint, kind string, amount bigint")


def test_global_and_local_sorting_put_nulls_last(frame):
    df = frame([(2,), (None,), (1,), (3,)], "v int")
    assert [row.v for row in ordering.sort_rows(df, ["v"]).collect()] == [1, 2, 3, None]
    locally_sorted = ordering.sort_rows(
        df.coalesce(1), ["v"], ascending=False, local=True
    )
    assert [row.v for row in locally_sorted.collect()] == [3, 2, 1, None]


def test_head_tail_and_extremes(frame):
    scores = frame([("a", 1), ("b", 3), ("c", 3), ("d", 2)], "name string, v int")
    assert rows(ordering.head(scores, 1, ["v"])) == [("a", 1, 1)]
    assert rows(ordering.tail(scores, 2, ["v", "name"])) == [("b", 3, 2), ("c", 3, 1)]
    extremes = ordering.extremes(scores, 1, "v", ties=["name"])
    assert rows(extremes) == [("a", 1, 1, "bottom"), ("b", 3, 1, "top")]


def test_global_row_positions(events):
    result = to_sorted_pandas(ordering.with_position(events, [desc("id")]), "id")
    assert result.position.tolist() == list(range(399, -1, -1))
    assert set(result.total_rows) == {400}


def test_row_positions_within_groups(events):
    result = to_sorted_pandas(ordering.with_position(events, ["id"], by=["kind"]), "id")
    groups = result.groupby("kind", dropna=False)
    assert result.position.tolist() == groups.cumcount().tolist()
    assert result.total_rows.tolist() == groups.id.transform("size").tolist()


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_running_totals(events, by):
    result = to_sorted_pandas(
        ordering.running_totals(events, ["id"], {"sum": "amount"}, by), "id"
    )
    groups = result.groupby(by or np.zeros(400), dropna=False).amount
    assert result.running_sum.tolist() == groups.cumsum().tolist()
    assert result.total_sum.tolist() == groups.transform("sum").tolist()


def test_lag_crosses_partition_boundaries_and_preserves_nulls(events):
    with_nulls = events.withColumn("amount", when(col("amount") > 2, col("amount")))
    result = to_sorted_pandas(
        ordering.with_lag(with_nulls, "id", "amount", by=["kind"]), "id"
    )
    expected = result.groupby("kind", dropna=False).amount.shift()
    pd.testing.assert_series_equal(result.previous, expected, check_names=False)


def test_repeat_rows_distributes_large_counts_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_SLICE", 10)
    counts = frame([("hot", 95), ("edge", 10), ("none", 0)], "name string, n bigint")
    repeated = ordering.repeat_rows(counts, "n").withColumn(
        "task", spark_partition_id()
    )
    result = to_sorted_pandas(repeated, "name", "copy")
    assert result["copy"].tolist() == [*range(10), *range(95)]
    assert result[result.name == "hot"].task.nunique() > 1


def test_duplicate_rows_get_consecutive_positions(frame):
    df = frame([(5,), (None,), (5,), (9,), (5,)], "v int")
    expected = [(0, 9), (1, 5), (2, 5), (3, 5), (4, None)]
    assert rows(ordering.rank_with_duplicates(df, [desc("v")])) == expected
