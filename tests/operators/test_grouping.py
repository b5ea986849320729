import pytest
from pyspark.sql.functions import col, desc, floor, lit, log10

from tabulyst.operators import grouping
from tests.comparison import rows


@pytest.fixture
def sales(frame):
    data = [("n", "x", 1), ("n", "x", 3), ("n", "y", 8), ("s", "x", 4), (None, "y", 5)]
    return frame(data, "region string, item string, price int")


def test_distinct_values_include_null(sales):
    assert rows(grouping.distinct_values(sales, "region")) == [(None,), ("n",), ("s",)]


def test_value_counts_and_proportions(sales):
    assert rows(grouping.value_counts(sales, "region")) == [
        ("n", 3, 0.75),
        ("s", 1, 0.25),
    ]
    counts_by_region = grouping.value_counts(sales, "item", by=["region"], dropna=False)
    assert rows(counts_by_region)[:2] == [(None, "y", 1, 1), ("n", "x", 2, 2 / 3)]


def test_group_mean_stddev_and_crosstab(sales):
    assert rows(grouping.group_mean(sales, ["region"], ["price"])) == [
        ("n", 3, 4),
        ("s", 1, 4),
    ]
    assert rows(grouping.group_mean_sd(sales, ["item"], "price"))[1] == (
        "y",
        2,
        6.5,
        1.5,
    )
    assert rows(grouping.crosstab(sales, "region", "item"))[0] == ("n", "x", 2)


def test_breakdown_counts_distinguish_ungrouped_columns_from_nulls(sales):
    counts = grouping.breakdown_counts(sales, [["item"], ["region", "item"]])
    assert rows(counts) == [
        ("item", "x", None, 3, 0.6),
        ("item", "y", None, 2, 0.4),
        ("region/item", "x", "n", 2, 2 / 3),
        ("region/item", "x", "s", 1, 1),
        ("region/item", "y", "n", 1, 1 / 3),
    ]


def test_dense_group_mean_keeps_empty_cells_and_unmatched_groups(sales):
    dense_means = grouping.dense_group_mean(
        sales, ["region"], {"item": ["y"]}, ["price"]
    )
    assert rows(dense_means) == [("n", "y", 1, 8), ("s", "y", 0, None)]


def test_pivot(sales):
    pivot = grouping.pivot_mean(sales, ["region"], "item", "price", ["x", "y"])
    assert rows(pivot) == [("n", 2, 8), ("s", 4, None)]


def test_top_groups_ranks_by_distinct_count_with_null_keys_last(sales):
    conditions = {"all": lit(True), "dear": col("price") > 4}
    assert rows(grouping.top_groups(sales, "region", "item", conditions, 2)) == [
        ("all", 1, "n", 2),
        ("all", 2, "s", 1),
        ("dear", 1, "n", 1),
        ("dear", 2, None, 1),
    ]


def test_approx_distinct_counts_are_independent_of_partitioning_and_duplicates(spark):
    group_key = floor(log10(col("id") + 1)).alias("g")
    source_df = spark.range(0, 99_999, 1, 1).select(group_key, "id")
    shuffled_df = (
        source_df.union(source_df).repartition(7).sortWithinPartitions(desc("id"))
    )
    first, second = (
        rows(grouping.approx_distinct_counts(df, ["g"], "id").drop("rows"))
        for df in (source_df, shuffled_df)
    )
    assert first == second
    assert [count for _, count in first] == pytest.approx(
        [9, 90, 900, 9000, 90_000], rel=0.03
    )
