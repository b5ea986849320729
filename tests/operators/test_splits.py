from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from tabulyst.functions.randomness import random_key
from tabulyst.operators import splits
from tests.comparison import to_sorted_pandas, get_physical_plan, rows


@pytest.fixture
def people(spark):
    label = when(col("id") < 3, 2).when(col("id") % 5 == 0, 1).otherwise(0)
    return spark.range(0, 1003, 1, 3).withColumn("label", label)


def repartition_and_reorder(df):
    return df.repartition(5).sortWithinPartitions(desc("id"))


@pytest.mark.parametrize(("count", "test_rows"), [(0, 0), (1, 1), (30, 3), (31, 4)])
def test_train_test_split_rounds_test_size_up(spark, count, test_rows):
    split = splits.train_test_split(spark.range(count), "id", 0.1, seed=1)
    assert split.where("split = 'test'").count() == test_rows


def test_train_test_split_avoids_shuffle_and_is_independent_of_partitioning(people):
    split = splits.train_test_split(people, "id", 0.2, seed=1)
    assert "Exchange" not in get_physical_plan(split)
    assert rows(split) == rows(
        splits.train_test_split(repartition_and_reorder(people), "id", 0.2, seed=1)
    )
    assert rows(split) != rows(splits.train_test_split(people, "id", 0.2, seed=2))


def test_stratified_split_preserves_label_proportions_within_one_row(people):
    split = splits.stratified_split(people, "id", "label", 0.2, seed=1)
    result = to_sorted_pandas(split, "id")
    counts = pd.crosstab(result.label, result.split)
    assert counts.test.sum() == 201
    assert (counts.test - counts.sum(axis=1) * 201 / 1003).abs().max() < 1
    ratios = [ratio for _, _, ratio in rows(splits.class_balance(split, "label"))]
    assert ratios == pytest.approx([4, 4], abs=0.1)


def test_train_validation_test_split_follows_key_order(people):
    key = random_key("id", seed=3)
    split = splits.train_validation_test_split(people, key, 0.25, 0.1).withColumn(
        "key", key
    )
    expected = ["test"] * 251 + ["validation"] * 76 + ["train"] * 676
    assert to_sorted_pandas(split, "key").split.tolist() == expected


def test_random_split_is_roughly_proportional(people):
    split = splits.random_split(people, "id", {"a": 7, "b": 3}, seed=1)
    assert dict(rows(splits.split_sizes(split))) == pytest.approx(
        {"a": 702, "b": 301}, abs=45
    )


def test_positional_split(people):
    split = to_sorted_pandas(
        splits.positional_split(repartition_and_reorder(people), "id", Fraction(6, 7)),
        "id",
    )
    assert split.split.tolist() == ["train"] * 859 + ["test"] * 144


@pytest.mark.parametrize("folds", [3, 10])
def test_folds_are_balanced_overall_and_within_labels(people, folds):
    result = to_sorted_pandas(
        splits.assign_folds(people, "id", folds, seed=1, label="label"), "id"
    )
    counts = pd.crosstab(result.fold, result.label, margins=True).drop("All")
    assert counts.index.tolist() == list(range(folds))
    assert (counts.max() - counts.min()).max() <= 1


def test_consecutive_folds_are_assigned_in_order_per_label(frame):
    df = frame([(i, i % 2) for i in range(8)], "id int, label int")
    result = to_sorted_pandas(
        splits.assign_consecutive_folds(df, "id", 2, "label"), "id"
    )
    assert result.fold.tolist() == [0, 0, 0, 0, 1, 1, 1, 1]


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(3000).select(when(col("id") < 2000, col("id")).alias("id"))
    sample = splits.sample_fraction(df, 0.8, seed=1)
    assert sample.where("id IS NULL").count() == pytest.approx(800, abs=45)
    assert rows(sample) == rows(
        splits.sample_fraction(repartition_and_reorder(df), 0.8, seed=1)
    )


def test_sampling_by_id_avoids_shuffle(people):
    sample = splits.sample_fraction(people, 0.8, seed=1, id_column="id")
    assert "Exchange" not in get_physical_plan(sample)
    assert sample.count() == pytest.approx(802, abs=45)


def test_single_task_sample_is_prefix_of_distributed_sample(people, monkeypatch):
    monkeypatch.setattr(splits, "MAX_SAMPLE_IN_ONE_TASK", 50)
    small_sample = to_sorted_pandas(
        splits.sample_n(people, "id", 50, seed=1), "position"
    )
    large_sample = to_sorted_pandas(
        splits.sample_n(people, "id", 400, seed=1), "position"
    )
    assert large_sample.position.tolist() == list(range(400))
    assert small_sample.equals(large_sample.head(50))
