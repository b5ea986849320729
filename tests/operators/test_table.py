import math

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import array, col, spark_partition_id, when

from tabulyst.operators import joins, table
from tests.comparison import get_physical_plan, rows


@pytest.fixture
def stones(frame):
    data = [(1, "Ideal", 0.5), (2, None, 1.0), (3, "ideal", math.nan)]
    return frame(data, "id int, `cut.grade` string, `carat weight` double")


def test_select_columns_by_name_position_and_type(stones):
    assert table.select_columns(stones, ["cut.grade", "id"]).columns == [
        "cut.grade",
        "id",
    ]
    assert table.select_columns(stones, positions=slice(1, 2)).columns == ["cut.grade"]
    assert table.select_columns(stones, positions=[-1]).columns == ["carat weight"]
    assert table.select_columns(stones, numeric_only=True).columns == [
        "id",
        "carat weight",
    ]


def test_drop_columns_raises_on_unknown_column(stones):
    assert table.drop_columns(stones, ["cut.grade"]).columns == ["id", "carat weight"]
    with pytest.raises(ValueError, match="carat"):
        table.drop_columns(stones, ["carat"])


def test_clean_names_normalizes_and_rejects_collisions(stones):
    cleaned = table.clean_names(stones, {"id": "stone-id", "absent": "ignored"})
    assert cleaned.columns == ["stone_id", "cut.grade", "caratweight"]
    with pytest.raises(ValueError, match="collide"):
        table.cleaned_names(["a b", "AB"])


def test_casts_are_strict_by_default(frame):
    df = frame([("1",), ("x",)], "v string")
    assert rows(table.cast_columns(df, {"v": "int"}, strict=False)) == [(None,), (1,)]
    with pytest.raises(NumberFormatException):
        table.cast_columns(df, {"v": "int"}).collect()


def test_filters(stones):
    assert table.filter_rows(stones, col("id") > 1, col("id") < 3).first().id == 2
    assert rows(table.filter_like(stones, "cut.grade", "I%").select("id")) == [(1,)]


def test_complete_and_incomplete_row_filters_are_complementary(stones):
    assert rows(table.drop_incomplete_rows(stones).select("id")) == [(1,)]
    assert rows(table.rows_with_nulls(stones).select("id")) == [(2,), (3,)]


def test_reshaping(frame):
    wide = frame([(1, 2.0, None)], "id int, a double, b double")
    assert rows(table.wide_to_long(wide, ["a", "b"], keep=["id"])) == [
        (1, "a", 2),
        (1, "b", None),
    ]
    array_df = table.map_rows(wide, v=array("id", "a"))
    assert rows(table.array_to_columns(array_df, "v", ["x", "y", "z"])) == [
        (1, 2, None)
    ]
    unioned = table.union_by_name(wide.select("id"), wide.select("a", "id"))
    assert rows(unioned) == [(1, None), (1, 2)]


def test_sql_exposes_dataframes_as_views(spark, stones):
    cached = table.materialize(stones)
    assert cached.is_cached
    assert rows(table.sql(spark, "SELECT max(id) FROM gems", gems=cached)) == [(3,)]
    cached.unpersist()


def test_joins_align_rows_on_id(frame):
    left = frame([(1, "a"), (2, "b")], "id int, name string")
    right = frame([(2, 20), (3, 30)], "id int, size int")
    expected = [(1, "a", None), (2, "b", 20), (3, None, 30)]
    assert rows(joins.concat_columns(left, right, "id")) == expected
    doubled = joins.assign_aligned(left, right, "id", {"twice": 2 * col("size")})
    assert rows(doubled) == [(1, "a", None), (2, "b", 40)]
    assert rows(joins.semi_join(left, right, "id")) == [(2, "b")]
    assert rows(joins.anti_join(left, right, "id")) == [(1, "a")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    join_key = when(col("id") < 100, 0).when(col("id") < 290, col("id") % 40)
    facts = spark.range(300).withColumn("key", join_key)
    lookup = spark.range(30).select(col("id").alias("key"), (-col("id")).alias("fact"))
    joined = joins.join_lookup(facts, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(joined)
    assert rows(joined) == rows(facts.join(lookup, "key", how).select(joined.columns))


def test_duplicate_rows_of_hot_key_are_distributed_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1000)
    duplicates = spark.range(0, 50_000, 1, 1).select((col("id") * 0).alias("id"))
    joined = joins.semi_join(duplicates, spark.range(3), "id")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 15_000
