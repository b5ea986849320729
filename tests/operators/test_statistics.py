import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tabulyst.operators import correlation, outliers, quantiles
from tests.comparison import to_sorted_pandas, get_physical_plan, rows


@pytest.fixture
def odd(frame):
    data = [
        (1, 1.0, None, 7, "b"),
        (2, math.nan, None, 7, "a"),
        (3, math.inf, None, 7, ""),
    ]
    return frame(data, "id int, x double, blank double, constant int, text string")


def test_quartiles_are_interpolated(frame):
    summary = quantiles.summarize(frame(zip([1, 2, 3, 4]), "v int"), "v").first()
    assert (summary.q1, summary.median, summary.q3) == (1.75, 2.5, 3.25)


@pytest.mark.usefixtures("many_partitions")
def test_summary_of_skewed_groups_matches_numpy(frame, rng):
    hot = rng.normal(1e9, 5, 900).round(1)
    cold = rng.integers(0, 3, 50).astype(float)
    data = [("hot", v) for v in hot] + [(None, v) for v in cold] + [("void", math.nan)]
    summary = quantiles.summarize(frame(data, "g string, v double"), "v", ["g"])
    assert "percentile" not in get_physical_plan(summary)
    actual = {row.g: row[1:] for row in summary.collect()}
    assert actual["void"] == (0, 1, *[None] * 7)
    for group_key, values in (("hot", hot), (None, cold)):
        five_number_summary = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected = (
            len(values),
            0,
            values.mean(),
            values.std(ddof=1),
            *five_number_summary,
        )
        assert actual[group_key] == pytest.approx(expected, rel=1e-11)


def test_group_median(frame):
    df = frame([("a", 1), ("a", 4), ("b", 2)], "g string, v int")
    assert rows(quantiles.group_median(df, ["g"], "v")) == [("a", 2.5), ("b", 2)]


def test_approx_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(0, 200_000, 1, 16).select((col("id") * 7919 % 200_000).alias("v"))
    summary = quantiles.summarize_approximately(df, "v").first()
    assert (summary.n, summary.minimum, summary.maximum) == (200_000, 0, 199_999)
    assert summary[2:5] == pytest.approx((50_000, 100_000, 150_000), abs=200)


def test_value_on_iqr_fence_is_not_an_outlier(frame):
    df = frame([("g", v) for v in (-1.1, 2, 3, 4, 7)], "g string, v double")
    stats = quantiles.box_stats(df, "v", ["g"]).first()
    assert (stats.whisker_low, stats.whisker_high, stats.outliers) == (2, 7, 1)


def test_correlations_use_pairwise_complete_rows(spark, rng):
    pdf = pd.DataFrame(
        rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)), columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1)
    pdf["d"] = np.where(pdf.a.isna(), rng.normal(size=500), 0.1)
    expected = pdf.corr()
    expected.loc["a", "d"] = expected.loc["d", "a"] = np.nan
    df = spark.createDataFrame(pdf.assign(c=pdf.c + 1e7)).repartition(5)
    cols = list(pdf)
    matrix = to_sorted_pandas(
        correlation.correlation_matrix(df, cols), "column_a", "column_b"
    )
    by_target = to_sorted_pandas(
        correlation.correlate_with(df, cols, cols), "target", "feature"
    )
    for result in (matrix, by_target):
        np.testing.assert_allclose(
            result.correlation, expected.values.ravel(), atol=1e-8
        )
        assert result.pairs[1] == len(pdf[["a", "b"]].dropna())


def test_level_correlations_match_one_hot_correlations(frame, rng):
    levels = rng.choice(["p", "q", None], 200)
    amounts = rng.normal(size=200)
    df = frame(zip(levels, amounts, strict=True), "kind string, y double")
    result = correlation.correlate_levels(
        df.withColumn("all", lit(1)), "y", ["kind", "all"]
    )
    expected = [np.corrcoef(levels == level, amounts)[0, 1] for level in "pq"]
    np.testing.assert_allclose(
        to_sorted_pandas(result, "level").correlation, [np.nan, *expected]
    )


def test_outlier_limits_are_applied_sequentially(frame):
    data = [(1, 5, 5.0), (2, 6, 99.0), (3, None, 1.0), (4, 1, 10.5)]
    df = frame(data, "id int, a int, b double")
    limits = [outliers.Limit("a", high=5), outliers.Limit("b", 0, 10)]
    assert rows(outliers.trim_outliers(df, limits).select("id")) == [(1,)]
    violations = df.select("id", outliers.first_violated_limit(limits))
    assert rows(violations) == [(1, None), (2, "a"), (3, "a"), (4, "b")]
    assert rows(outliers.trim_counts(df, limits)) == [
        (1, "a", 4, 1, 1, 2),
        (2, "b", 2, 0, 1, 1),
    ]
