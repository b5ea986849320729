from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabulyst.plans import credit
from tabulyst.plans.credit import accounts, learners
from tests import brute_force
from tests.comparison import to_sorted_pandas

FEATURES = list(accounts.FEATURES)


def load_valid_accounts(data_dir):
    pdf = (
        pd.read_parquet(f"{data_dir}/credit_accounts.parquet").dropna().astype("int64")
    )
    pdf = pdf.rename(columns={accounts.TARGET_COLUMN: "label"})
    return pdf.sort_values("account_id", ignore_index=True)


@pytest.fixture
def small_ensembles(monkeypatch):
    """Limit each ensemble to three trees, enough to test a job end to end in seconds."""
    for name, learner in learners.ENSEMBLES.items():
        monkeypatch.setitem(learners.ENSEMBLES, name, replace(learner, trees=3))


def test_profile_indicators_match_pandas(spark, odd_dir):
    pdf = pd.read_parquet(f"{odd_dir}/credit_accounts.parquet").sort_values(
        "account_id"
    )
    expected = pd.get_dummies(
        pdf[list(accounts.DEMOGRAPHIC_COLUMNS)].astype("Int64").astype("category")
    )
    result = to_sorted_pandas(
        credit.credit_profile_indicators(spark, odd_dir), "account_id"
    )
    assert list(result) == ["account_id", *expected]
    assert np.array_equal(result[list(expected)], expected)


def test_stratified_split_publishes_train_and_test_sets(
    spark, odd_dir, output_dir, report
):
    result = to_sorted_pandas(
        credit.credit_stratified_split(spark, odd_dir, output_dir), "account_id"
    )
    test = result[result.split == "test"]
    assert set(test.split_rows) == {len(test)} == {-(-len(result) // 5)}
    assert abs(test.label.sum() - len(test) * result.label.mean()) < 1
    assert sorted(report("test").account_id) == test.account_id.tolist()
    assert set(FEATURES) < set(report("train"))


def test_both_fold_assignments_are_balanced(spark, odd_dir):
    result = to_sorted_pandas(
        credit.credit_fold_assignment(spark, odd_dir), "account_id"
    )
    for num_folds in (5, 10):
        counts = pd.crosstab(
            result[f"fold_{num_folds}"], result.label, margins=True
        ).drop("All")
        assert len(counts) == num_folds and (counts.max() - counts.min()).max() <= 1


def test_latest_payment_status_is_most_important_feature(spark, sample_dir):
    nodes = (
        credit.credit_tree_nodes(spark, sample_dir)
        .toPandas()
        .set_index(["criterion", "node"])
    )
    pdf = load_valid_accounts(sample_dir)
    for criterion in ("entropy", "gini"):
        tree = nodes.loc[criterion]
        assert (tree.feature[1], tree.depth.max()) == ("pay_0", 5)
        assert tree.defaults[2] == pdf.label[pdf.pay_0 <= tree.threshold[1]].sum()
    top = credit.credit_feature_importance(spark, sample_dir).where("place = 1").first()
    assert top.feature == "pay_0" and top.importance > 0.35


def test_extra_trees_scores_meet_auc_thresholds(spark, sample_dir):
    splits = (
        credit.credit_extra_trees_scores(spark, sample_dir).toPandas().groupby("split")
    )
    auc = {name: brute_force.auc(split.label, split.score) for name, split in splits}
    assert auc["train"] > 0.95 and auc["test"] > 0.64


@pytest.mark.usefixtures("small_ensembles")
@pytest.mark.parametrize(
    "job", [credit.credit_adaboost_scores, credit.credit_gradient_boosting_scores]
)
def test_boosted_scores_meet_held_out_auc_threshold(spark, sample_dir, job):
    result = to_sorted_pandas(job(spark, sample_dir), "account_id")
    test = result[result.split == "test"]
    assert result.label.tolist() == load_valid_accounts(sample_dir).label.tolist()
    assert (
        len(test) == -(-len(result) // 5)
        and brute_force.auc(test.label, test.score) > 0.6
    )
    assert (result.predicted == (result.score > 0.5)).all()


def test_streaming_scores_meet_auc_threshold(spark, sample_dir):
    scored = to_sorted_pandas(
        credit.credit_stream_scoring(spark, sample_dir), "account_id"
    )
    labeled = scored.merge(load_valid_accounts(sample_dir), validate="1:1")
    assert brute_force.auc(labeled.label, labeled.score) > 0.7


def test_best_first_forest_nodes_reproduce_published_scores(
    spark, sample_dir, output_dir, report
):
    nodes = to_sorted_pandas(
        credit.credit_best_first_forest(spark, sample_dir, output_dir), "tree", "node"
    )
    pdf = load_valid_accounts(sample_dir)
    assert nodes.groupby("tree").size().tolist() == [31] * 50 and nodes.node.max() > 31
    assert nodes.split_order.value_counts().to_dict() == dict.fromkeys(range(1, 16), 50)
    scores = np.zeros(len(pdf))
    node_masks = {1: np.ones(len(pdf), bool)}
    for node in nodes.itertuples():
        mask = node_masks[node.node]
        assert node.accounts == mask.sum()
        if node.feature is None:
            scores[mask] += node.default_draws / node.draws / 50
        else:
            left = pdf[node.feature].values <= node.threshold
            node_masks.update(
                {2 * node.node: mask & left, 2 * node.node + 1: mask & ~left}
            )
    np.testing.assert_allclose(report("scores").sort_values("account_id").score, scores)
    assert brute_force.auc(pdf.label, scores) > 0.73
