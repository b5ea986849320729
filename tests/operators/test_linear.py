import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tabulyst.operators import linear
from tabulyst.operators.linear import distributions
from tests import brute_force
from tests.comparison import to_sorted_pandas


@pytest.fixture
def sample(rng):
    """Generate regression data with an ill-conditioned, rank-deficient design matrix.

    ``year`` causes the poor conditioning, and ``on`` plus ``off`` equals the intercept column.
    """
    pdf = pd.DataFrame({"id": range(300), "year": rng.integers(2006, 2019, 300)})
    pdf["kms"], pdf["on"] = rng.uniform(0, 9e4, 300), rng.integers(0, 2, 300)
    pdf["y"] = 3 * pdf.year - 1e-4 * pdf.kms + pdf.on + rng.exponential(4, 300)
    return pdf.assign(off=1 - pdf.on, never=0, always=0.3)


def fit(spark, sample, terms, response="y"):
    df = spark.createDataFrame(sample).repartition(3)
    return df, linear.fit_least_squares(
        df, {"m": linear.LinearModel.on(response, terms)}
    )


@pytest.mark.parametrize(
    ("terms", "rank"),
    [(["year", "kms"], 3), (["year", "kms", "on", "off", "never", "always"], 4)],
)
def test_estimates_match_pseudo_inverse(spark, sample, terms, rank):
    _, fits = fit(spark, sample, terms)
    estimates = linear.coefficient_table(spark, fits).toPandas()
    coefficients, std_errors, residuals = brute_force.least_squares(
        sample[terms], sample.y
    )
    np.testing.assert_allclose(
        estimates.coefficient, coefficients, rtol=1e-6, atol=1e-8
    )
    np.testing.assert_allclose(estimates.std_error, std_errors, rtol=1e-6, atol=1e-8)
    assert estimates.t_value.isna().tolist() == [
        term == "never" for term in estimates.term
    ]

    summary = linear.fit_summary(spark, fits).first()
    assert (summary.n, summary.design_rank) == (300, rank)
    assert summary.r_squared == pytest.approx(
        1 - residuals.var() / sample.y.var(ddof=0)
    )
    assert summary.aic == pytest.approx(
        2 * rank + 300 * (np.log(2 * np.pi * residuals.var()) + 1)
    )


def test_f_test_matches_t_test_for_single_term(spark, sample):
    _, fits = fit(spark, sample, ["on"])
    slope = linear.coefficient_table(spark, fits).collect()[1]
    summary = linear.fit_summary(spark, fits).first()
    assert (summary.f_value, summary.f_p_value) == pytest.approx(
        (slope.t_value**2, slope.p_value)
    )


def test_invalid_and_filtered_rows_are_excluded_per_model(frame):
    points = frame(
        [(0.0, 1.0), (1.0, 3.0), (2.0, None), (math.nan, 0.0)], "x double, y double"
    )
    model = linear.LinearModel.on("y", ["x"])
    no_rows_model = linear.LinearModel.on("y", ["x"], where=col("y") > 9)
    fits = linear.fit_least_squares(points, {"line": model, "nothing": no_rows_model})
    assert fits["line"].coefficients == pytest.approx([1, 2])
    assert linear.coefficient_table(points.sparkSession, fits).count() == 0
    summary = linear.fit_summary(points.sparkSession, fits).collect()
    assert summary == [("line", 2, 2, 1, *[None] * 6), ("nothing", 0, 0, *[None] * 7)]


@pytest.mark.usefixtures("many_partitions")
def test_residual_diagnostics(spark, sample):
    df, fits = fit(spark, sample, ["year", "kms"])
    result = linear.residual_diagnostics(df, fits, "id").first()
    _, _, residuals = brute_force.least_squares(sample[["year", "kms"]], sample.y)
    standardized = residuals / residuals.std()
    design = brute_force.with_intercept(sample[["year", "kms"]])
    assert result.skewness == pytest.approx(np.mean(standardized**3))
    assert result.kurtosis == pytest.approx(np.mean(standardized**4))
    assert result.durbin_watson == pytest.approx(
        np.sum(np.diff(standardized) ** 2) / 300
    )
    assert result.condition_number == pytest.approx(np.linalg.cond(design))


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 12.7062047), (2, 4.3026527), (30, 2.0422725), (1e12, 1.9599640)],
)
def test_t_quantiles_match_published_tables(df, critical):
    assert distributions.t_critical(0.95, df) == pytest.approx(critical, rel=1e-6)


@pytest.mark.parametrize("value", [0, 0.01, 1, 3, 25])
@pytest.mark.parametrize("df", [1, 7, 30_000])
def test_f_tail_matches_closed_form_for_two_terms(value, df):
    assert distributions.f_tail(value, 2, df) == pytest.approx(
        (1 + 2 * value / df) ** (-df / 2)
    )


def test_omnibus_statistic_is_chi_squared_for_normal_samples(rng):
    samples = rng.normal(size=(4000, 120))
    standardized = (samples - samples.mean(1, keepdims=True)) / samples.std(
        1, keepdims=True
    )
    moments = zip((standardized**3).mean(1), (standardized**4).mean(1), strict=True)
    statistics = np.array(
        [distributions.omnibus_statistic(120, *pair) for pair in moments]
    )
    assert statistics.mean() == pytest.approx(2, abs=0.12)
    assert np.mean(statistics > 5.991) == pytest.approx(0.05, abs=0.015)
    assert distributions.omnibus_statistic(7, 0.1, 3) is None


def test_elastic_net_satisfies_optimality_conditions(spark, sample):
    terms = ["year", "kms", "on", "off", "always"]
    df = spark.createDataFrame(sample)
    model = linear.LinearModel.on("y", terms)
    unpenalized, *penalized = linear.fit_elastic_net(
        df, model, [0, 0.01, 0.3], l1_ratio=0.5
    )
    standardized = (sample - sample.mean()) / sample.std(ddof=0)
    x = standardized[terms].assign(always=0).values
    y = standardized.y.values
    for result in penalized:
        b = result.coefficients
        half_strength = result.strength / 2
        neg_grad = x.T @ (y - x @ b) / 300 - half_strength * b
        np.testing.assert_allclose(
            neg_grad[b != 0], half_strength * np.sign(b[b != 0]), atol=1e-8
        )
        assert np.all(np.abs(neg_grad[b == 0]) <= half_strength)
        penalty = half_strength * np.abs(b).sum() + half_strength / 2 * b @ b
        assert result.objective == pytest.approx(
            np.mean((y - x @ b) ** 2) / 2 + penalty
        )

    fitted = to_sorted_pandas(
        df.select("id", unpenalized.prediction.alias("p")), "id"
    ).p
    _, _, residuals = brute_force.least_squares(sample[terms], sample.y)
    np.testing.assert_allclose(sample.y - fitted, residuals, atol=1e-4)


def test_categorical_fit_matches_pseudo_inverse_on_one_hot_columns(spark, rng):
    pdf = pd.DataFrame(
        {"day": rng.integers(12, size=80), "kind": rng.choice(["a", "b"], 80)}
    )
    pdf = pdf.assign(x=rng.normal(size=80), twice=2.0 * pdf.day, y=rng.normal(size=80))
    levels = {"kind": ["a", "b", "unseen"], "day": list(range(13))}
    model = linear.LinearModel("y", {"x": "x", "twice": "twice"}, categories=levels)
    df = spark.createDataFrame(pdf.reset_index())
    fit = linear.fit_least_squares(df, {"model": model})["model"]

    one_hot = {
        f"{name}={level}": pdf[name] == level
        for name in levels
        for level in levels[name]
    }
    terms = pdf.assign(**one_hot)[fit.term_names[1:]]
    coefficients, std_errors, residuals = brute_force.least_squares(terms, pdf.y)
    np.testing.assert_allclose(fit.coefficients, coefficients, atol=1e-9)
    actual_std_errors = np.sqrt(fit.variances * fit.residual_squares / fit.residual_df)
    np.testing.assert_allclose(actual_std_errors, std_errors, atol=1e-7)
    actual_residuals = to_sorted_pandas(
        df.withColumn("residual", fit.residual()), "index"
    ).residual
    np.testing.assert_allclose(actual_residuals, residuals, atol=1e-9)
