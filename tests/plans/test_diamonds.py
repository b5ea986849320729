import numpy as np
import pytest

from tabulyst.plans import diamonds
from tabulyst.plans.diamonds import cells
from tests import brute_force
from tests.comparison import to_sorted_pandas, rows


@pytest.fixture(scope="module")
def usable(spark, sample_dir):
    return to_sorted_pandas(
        cells.to_numeric(cells.read_raw_diamonds(spark, sample_dir)).dropna(),
        "diamond_id",
    )


def test_csv_ingest_parses_numbers_and_ordinal_encodes_grades(
    spark, tmp_path, output_dir, report
):
    # The second row is intentionally malformed.
    lines = [
        ",".join(["diamond_id", *cells.COLUMNS]),
        "1, 0.3 ,Very Good,J,IF,61,55,5e2,4,4,0",
        '2,"0,31","Ideal,\n""x""",d,,NA,NaN,1,2,3,4',
    ]
    path = tmp_path / "diamonds.csv"
    path.write_text("\n".join(lines))
    assert rows(diamonds.ingest_diamond_csv(spark, str(path), output_dir)) == [
        (1, 0.3, 3, 7, 8, 61, 55, 500, 4, 4, 0),
        (2, *[None] * 6, 1, 2, 3, 4),
    ]
    assert report("nulls")[["before", "after"]].sum().tolist() == [1, 6]


def test_fit_metrics_and_unregularized_elastic_net_match_least_squares(
    spark, sample_dir, usable
):
    _, _, residuals = brute_force.least_squares(
        usable[list(cells.FEATURES)], usable.price
    )
    errors = np.round(usable.price - residuals) - usable.price
    result = diamonds.diamond_fit_metrics(spark, sample_dir).first()
    expected = len(usable), np.mean(errors**2), 100 * np.mean(errors.abs() <= 200)
    assert (result.n, result.mse, result.within_percent) == pytest.approx(expected)

    fits = to_sorted_pandas(
        diamonds.diamond_elastic_net(spark, sample_dir), "strength_percent"
    )
    assert fits.objective[0] == pytest.approx(
        residuals.var() / usable.price.var(ddof=0) / 2
    )
    assert fits.objective.is_monotonic_increasing and 0 in fits.coefficients[2]


def test_forest_outperforms_linear_model_on_test_set(
    spark, sample_dir, usable, output_dir, report
):
    result = to_sorted_pandas(
        diamonds.diamond_price_prediction(spark, sample_dir, output_dir), "diamond_id"
    )
    is_train = result.split == "train"
    assert is_train.mean() == pytest.approx(0.7, abs=0.03)
    train = usable[is_train]
    _, _, residuals = brute_force.least_squares(
        train[list(cells.FEATURES)], train.price
    )
    np.testing.assert_allclose(
        result.linear_prediction[is_train], train.price - residuals
    )

    metrics = report("test_metrics").set_index("model")
    assert 0.8 < metrics.r_squared["linear"] < metrics.r_squared["forest"]
    assert metrics.within_percent.forest == pytest.approx(
        100 * result.forest_within[~is_train].mean()
    )
    assert report("forest_depths").query("is_best").max_depth.tolist() == [10]


def test_tuning_ranks_deeper_forests_first(spark, sample_dir, usable):
    result = to_sorted_pandas(
        diamonds.diamond_forest_tuning(spark, sample_dir), "mean_rmse"
    )
    assert result.is_best.tolist() == [True, False, False, False]
    assert result.max_depth.tolist() == [10, 10, 5, 5]
    assert result.mean_rmse.max() < 0.4 * usable.price.std()
