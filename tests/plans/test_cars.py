import numpy as np
import pytest

from tabulyst.plans import cars, sql_statements
from tests import brute_force
from tests.comparison import run_sql

TERMS = {
    "price": ["model_year", "kms_driven", "present_price"],
    "loss": ["model_year", "kms_driven"],
}
RESPONSES = {"price": "selling_price", "loss": "loss"}
DRIVETRAIN = ["automatic", "manual", "cng", "diesel", "petrol"]


@pytest.fixture(scope="module")
def kept(odd_dir):
    return run_sql(sql_statements()["car_listings_prepare"], odd_dir).to_pandas()


def fit_reference_model(listings, model, extra_terms=()):
    labeled = listings.dropna(subset=RESPONSES[model])
    return brute_force.least_squares(
        labeled[[*TERMS[model], *extra_terms]], labeled[RESPONSES[model]]
    )


def test_regressions_match_reference_and_publish_reports(
    spark, odd_dir, kept, output_dir, report
):
    result = cars.car_price_drivers(spark, odd_dir, output_dir).toPandas()
    result = result.assign(term=result.term.str.lower()).set_index(["model", "term"])
    known_drivetrain = kept[kept[DRIVETRAIN].sum(axis=1) == 2]
    for model in TERMS:
        for name, listings, extra_terms in (
            (model, kept, []),
            (f"{model}_full", known_drivetrain, DRIVETRAIN),
        ):
            actual = result.loc[name].loc[["intercept", *TERMS[model], *extra_terms]]
            coefficients, std_errors, _ = fit_reference_model(
                listings, model, extra_terms
            )
            np.testing.assert_allclose(actual.coefficient, coefficients, rtol=1e-6)
            np.testing.assert_allclose(actual.std_error, std_errors, rtol=1e-6)

    assert len(report("listings")) == report("trimming").rows_out.min() == len(kept)
    assert sorted(report("models").design_rank) == [3, 4, 6, 7]
    assert len(report("correlations")) == 25


def test_summary_and_diagnostics_match_reference_residuals(spark, odd_dir, kept):
    summary_df = cars.car_fit_summary(spark, odd_dir)
    diagnostics_df = cars.car_residual_diagnostics(spark, odd_dir)
    for row in summary_df.join(diagnostics_df, ["model", "n"]).collect():
        _, _, residuals = fit_reference_model(kept, row.model)
        standardized = residuals / residuals.std()
        skew_kurtosis_term = (
            np.mean(standardized**3) ** 2 + (np.mean(standardized**4) - 3) ** 2 / 4
        )
        variance = kept[RESPONSES[row.model]].var(ddof=0)
        assert row.n == len(residuals)
        assert row.r_squared == pytest.approx(1 - residuals.var() / variance)
        assert row.jarque_bera == pytest.approx(row.n / 6 * skew_kurtosis_term)
