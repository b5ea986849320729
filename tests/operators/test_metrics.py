import pytest
from pyspark.sql.functions import lit

from tabulyst.operators import metrics
from tests import brute_force
from tests.comparison import rows


@pytest.fixture
def scored(frame):
    data = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None), (None, 0.7)]
    return frame(data, "label int, score double")


def test_regression_metrics(frame):
    predictions = frame([(1, 2), (2, 2), (6, 5), (9, None)], "y int, p int")
    result = metrics.regression_metrics(predictions, "y", "p", tolerance=0).first()
    assert result == pytest.approx((3, 2 / 3, 2 / 3, (2 / 3) ** 0.5, 6 / 7, 2, 100 / 3))


def test_r_squared_is_null_for_constant_label(frame):
    predictions = frame([(0.1, 0.0)] * 3, "y double, p double")
    assert metrics.regression_metrics(predictions, "y", "p").first().r_squared is None


def test_undefined_rates_are_zero(scored):
    result = metrics.binary_metrics(scored.dropna(), "label", lit(0)).first()
    assert result == (0, 0, 2, 2, 0.5, 0, 0, 0)


def test_thresholds_are_exclusive(scored):
    sweep = metrics.threshold_sweep(scored, "label", "score", [0.4, 0.5])
    expected = [(0.4, 2, 1, 1), (0.5, 1, 0, 0.5)]
    assert rows(sweep.select("threshold", "tp", "fp", "recall")) == expected


def test_roc_pr_curves_have_one_point_per_distinct_score(scored):
    assert rows(metrics.roc_pr_curves(scored, "label", "score")) == [
        (0.1, 2, 2, 1, 1, 0.5, True),
        (0.5, 2, 1, 1, 0.5, 2 / 3, False),
        (0.9, 1, 0, 0.5, 0, 1, False),
    ]


def test_auc_gives_ties_half_weight_and_requires_both_classes(scored):
    assert rows(metrics.roc_auc(scored, "label", "score")) == [(0.875,)]
    assert rows(metrics.roc_auc(scored.filter("label = 1"), "label", "score")) == [
        (None,)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_model_comparison_matches_brute_force(frame, rng):
    labels = rng.integers(0, 2, 600)
    scores = (rng.random(600) * 0.7 + 0.3 * labels).round(2)
    df = frame(
        zip(["m"] * 600, labels, scores, strict=True),
        "model string, y bigint, s double",
    )
    result = metrics.compare_models(df, "y", "s").first()
    assert result.auc == pytest.approx(brute_force.auc(labels, scores))
    assert result.label_auc == pytest.approx(
        brute_force.auc(labels, 1 * (scores > 0.5))
    )
    assert result.accuracy == pytest.approx(((scores > 0.5) == labels).mean())


def test_confusion_matrix_includes_zero_count_cells(frame):
    predictions = frame([(0, 0), (0, 1), (0, 1), (0, 1)], "y int, p int")
    expected = [(0, 0, 1, 0.25), (0, 1, 3, 0.75), (1, 0, 0, None), (1, 1, 0, None)]
    assert rows(metrics.confusion_matrix(predictions, "y", "p", [0, 1])) == expected
