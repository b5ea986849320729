from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from tabulyst.operators import trees
from tabulyst.operators.trees import boosting, fitting, tops, voting
from tabulyst.support.small import TooLargeError
from tests.comparison import to_sorted_pandas, rows

BINARY = trees.Task("id", "features", "label")
REGRESSION = replace(BINARY, classes=0)


@pytest.fixture(scope="module")
def points():
    """Integer-valued features, so every threshold is tried. A third of the rows are identical."""
    matrix = np.random.default_rng(3).integers(-20, 21, (1500, 5)).astype(float)
    matrix[::3] = matrix[0]
    matrix[:, 4] = 7
    return matrix


@pytest.fixture(scope="module")
def labels(points):
    """Binary labels with a circular boundary in the first two features and 10% label noise."""
    inside = np.hypot(points[:, 0] - 3, points[:, 1]) < 15
    return (inside ^ (np.random.default_rng(4).random(len(points)) < 0.1)).astype(int)


@pytest.fixture(scope="module")
def table(vectors, points, labels):
    return vectors(points, label=labels)


def scores(model, df, column="score"):
    return to_sorted_pandas(model.transform(df), "id")[column].values


def impurity(labels, criterion):
    probs = np.bincount(labels)[np.bincount(labels) > 0] / len(labels)
    return 1 - probs @ probs if criterion == "gini" else -probs @ np.log2(probs)


def split_impurity(labels, left_mask, criterion):
    return sum(
        mask.sum() * impurity(labels[mask], criterion)
        for mask in (left_mask, ~left_mask)
    )


def candidate_splits(points):
    return [column <= value for column in points.T for value in np.unique(column)[:-1]]


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_every_split_minimizes_impurity(spark, table, points, labels, criterion):
    model = trees.fit(table, BINARY, trees.decision_tree(criterion, max_depth=4))
    node_masks = {1: np.ones(len(points), bool)}
    for node in trees.tree_nodes(spark, model).collect():
        mask = node_masks.pop(node.node)
        assert node.class_rows == np.bincount(labels[mask], minlength=2).tolist()
        assert node.impurity == pytest.approx(impurity(labels[mask], criterion))
        if node.feature is None:
            assert node.depth == 4 or node.impurity == 0
            continue
        left = points[:, int(node.feature[-2])] <= node.threshold
        best = min(
            split_impurity(labels[mask], split, criterion)
            for split in candidate_splits(points[mask])
        )
        assert split_impurity(labels[mask], left[mask], criterion) == pytest.approx(
            best
        )
        node_masks.update({2 * node.node: mask & left, 2 * node.node + 1: mask & ~left})
    assert not node_masks


def test_histogram_passes_and_task_local_training_build_same_tree(
    spark, table, monkeypatch
):
    learner = trees.decision_tree(max_depth=7, min_leaf=3)
    task_nodes_df = trees.tree_nodes(spark, trees.fit(table, BINARY, learner))
    monkeypatch.setattr(tops, "MIN_BRANCH_LEVELS", 99)
    monkeypatch.setattr(tops, "MAX_HISTOGRAM_BYTES", 50_000)
    assert rows(trees.tree_nodes(spark, trees.fit(table, BINARY, learner))) == rows(
        task_nodes_df
    )
    assert task_nodes_df.agg(F.min("rows")).first()[0] == 3


def test_full_regression_tree_predicts_mean_label_for_duplicate_features(
    vectors, points, rng
):
    targets = rng.normal(100, 10, len(points))
    df = vectors(points, label=targets)
    learner = trees.decision_tree("variance", max_depth=60, max_features=1)
    model = trees.fit(df, REGRESSION, learner)
    _, group_ids = np.unique(points, axis=0, return_inverse=True)
    expected = (np.bincount(group_ids, targets) / np.bincount(group_ids))[group_ids]
    np.testing.assert_allclose(scores(model, df, "prediction"), expected)


@pytest.mark.parametrize("learner", [trees.random_forest(30), trees.extra_trees(30)])
def test_forests_recover_circular_boundary_on_held_out_rows(
    spark, table, points, learner
):
    model = trees.fit(table.where("id < 1100"), BINARY, learner)
    predicted = scores(model, table.where("id >= 1100"), "prediction")
    assert (
        np.mean(predicted == (np.hypot(points[1100:, 0] - 3, points[1100:, 1]) < 15))
        > 0.9
    )
    importance = to_sorted_pandas(trees.feature_importance(spark, model), "place")
    assert set(importance.feature[:2]) == {"features[0]", "features[1]"}
    assert (importance.importance.sum(), importance.importance[4]) == pytest.approx(
        (1, 0)
    )


def test_forest_is_independent_of_partitioning_and_row_order(table):
    shuffled_df = table.repartition(7).sortWithinPartitions(desc("id"))
    first, second = (
        trees.fit(df, BINARY, trees.random_forest(8)) for df in (table, shuffled_df)
    )
    assert np.array_equal(scores(first, table), scores(second, table))


@pytest.mark.parametrize("classes", [2, 3])
def test_model_too_large_to_collect_matches_collected_model(
    spark, table, monkeypatch, classes
):
    task = replace(BINARY, classes=classes)
    table = table.withColumn("label", (col("label") + col("id") % 2) % classes)
    subsets = [col("id") % 4 != held_out for held_out in range(2)]
    data = trees.TrainingSet.prepare(table, task, subsets)
    variants = trees.random_forest(6), trees.random_forest(2, max_depth=3)
    monkeypatch.setattr(fitting, "MAX_BUNDLE_ROWS", 800)
    collected = trees.fit_on(data, *variants)
    monkeypatch.setattr(fitting, "MAX_MODEL_BYTES", 0)
    monkeypatch.setattr(voting, "MAX_SLICE_BYTES", 8_000)
    stored = trees.fit_on(data, *variants)

    assert isinstance(stored.trees, list)
    scoring_filters = [col("id") > 50, col("id") < 900]
    expected, actual = (
        to_sorted_pandas(
            model.transform_all(table, scoring_filters), "id", "subset", "variant"
        )
        for model in (collected, stored)
    )
    assert len(actual) == 2 * (1449 + 900)
    np.testing.assert_allclose(actual.score, expected.score)
    expected, actual = (
        trees.feature_importance(spark, m).toPandas() for m in (collected, stored)
    )
    np.testing.assert_allclose(actual.importance, expected.importance)


def test_trees_are_trained_in_batches_when_top_nodes_exceed_limit(table, monkeypatch):
    learner = trees.Learner(trees=3, max_depth=6)
    expected = scores(trees.fit(table, BINARY, learner), table)
    monkeypatch.setattr(fitting, "MAX_TOP_NODES", 1)
    model = trees.fit(table, BINARY, learner)
    assert len(model.trees) == 3
    np.testing.assert_allclose(scores(model, table), expected)


def test_candidates_sharing_trees_match_separate_fits(table):
    learners = [trees.decision_tree(max_depth=6), trees.decision_tree(max_depth=2)]
    data = trees.TrainingSet.prepare(table, BINARY)
    shared = trees.fit_candidates(data, learners)
    assert len(shared.ensembles) == 1
    shallow_scores = to_sorted_pandas(
        shared.transform(table).where("candidate = 1"), "id"
    ).score
    np.testing.assert_allclose(
        shallow_scores, scores(trees.fit_on(data, learners[1]), table)
    )


def test_gradient_boosting_matches_reference_newton_stumps(
    table, points, labels, monkeypatch
):
    monkeypatch.setattr(boosting, "STAGES_PER_CHECKPOINT", 2)
    margin = np.full(
        len(labels), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for _ in range(5):
        prob = 1 / (1 + np.exp(-margin))
        residual, hessian = labels - prob, prob * (1 - prob)
        leaf_ids = [1 * split for split in candidate_splits(points)]
        steps = [
            (np.bincount(ids, residual) / np.bincount(ids, hessian))[ids]
            for ids in leaf_ids
        ]
        margin += 0.3 * max(steps, key=residual.dot)
    model = trees.fit(
        table, BINARY, trees.gradient_boosting(5, max_depth=1, learning_rate=0.3)
    )
    np.testing.assert_allclose(scores(model, table), 1 / (1 + np.exp(-margin)))


def test_adaboost_matches_reference_reweighted_stumps(
    table, points, labels, monkeypatch
):
    monkeypatch.setattr(boosting, "STAGES_PER_CHECKPOINT", 4)
    monkeypatch.setattr(boosting, "SMOOTHING", 0)
    weights, logits = np.ones(len(labels)), []
    for _ in range(6):
        candidate_probs = [
            (np.bincount(split, weights * labels) / np.bincount(split, weights))[
                1 * split
            ]
            for split in candidate_splits(points)
        ]
        gini = [weights @ (prob * (1 - prob)) for prob in candidate_probs]
        prob = candidate_probs[np.argmin(gini)]
        logits.append(np.log(prob / (1 - prob)))
        weights *= np.exp(-0.5 * np.where(labels, 1, -1) * logits[-1] / 2)
    model = trees.fit(table, BINARY, trees.adaboost(6, learning_rate=0.5))
    np.testing.assert_allclose(
        scores(model, table), 1 / (1 + np.exp(-np.mean(logits, axis=0)))
    )


def test_boosting_on_multiple_subsets_matches_separate_fits(table):
    learner = trees.adaboost(3, max_depth=2)
    data = trees.TrainingSet.prepare(table, BINARY, [col("id") < 700, col("id") >= 400])
    joint_df = trees.fit_on(data, learner).transform_all(table).where("subset = 1")
    subset_model = trees.fit_on(data.only([1]), learner)
    np.testing.assert_allclose(
        to_sorted_pandas(joint_df, "id").score, scores(subset_model, table)
    )


@pytest.mark.parametrize(
    "learner", [trees.random_forest(20), trees.gradient_boosting(2)]
)
def test_fit_handles_single_row_and_empty_input(vectors, learner):
    df = vectors([[1.0, 2.0]], label=[1])
    assert scores(trees.fit(df, BINARY, learner), df, "prediction") == [1]
    assert scores(trees.fit(df.limit(0), BINARY, learner), df, "prediction") == [0]


def test_rejects_invalid_labels_and_criteria(vectors):
    with pytest.raises(PythonException, match="numbered from 0"):
        trees.TrainingSet.prepare(vectors([[1.0]], label=[2]), BINARY)
    with pytest.raises(ValueError, match="variance"):
        trees.fit(vectors([[1.0]], label=[1]), REGRESSION, trees.decision_tree("gini"))
    with pytest.raises(ValueError, match="criterion"):
        trees.decision_tree("log_loss")


def test_tree_learns_rare_binary_feature(spark):
    flag = (col("id") % 20_000 == 7).cast("int")
    df = spark.range(400_000).withColumns(
        {"features": array(F.hash("id"), flag), "label": flag}
    )
    model = trees.fit(df, BINARY, trees.decision_tree(max_depth=1))
    assert scores(model, df.where("label = 1")).tolist() == [1] * 20


def test_bins_are_balanced_apart_from_dominant_value(vectors, rng):
    values = rng.lognormal(0, 2, 20_000) * rng.choice(
        [-1, 0, 0, 0, 0, 0, 0, 0, 0, 1], 20_000
    )
    skewed_df = vectors(values[:, None], label=values > 1)
    [edges], [shuffled_edges] = (
        trees.TrainingSet.prepare(df, BINARY).binned(16).edges
        for df in (skewed_df, skewed_df.repartition(7))
    )
    sizes = np.sort(np.bincount(np.searchsorted(edges, values)))
    assert (
        len(sizes) == 16
        and sizes[-2] < 2.2 * sizes[0]
        and np.array_equal(edges, shuffled_edges)
    )


@pytest.mark.parametrize("min_branch_levels", [3, 99], ids=["in tasks", "in passes"])
def test_extra_trees_separate_values_that_would_share_a_bin(
    vectors, monkeypatch, min_branch_levels
):
    monkeypatch.setattr(tops, "MIN_BRANCH_LEVELS", min_branch_levels)
    labels = (np.arange(500) == 250).astype(int)
    df = vectors(1e9 + np.arange(500)[:, None] / 8, label=labels)
    assert np.array_equal(
        scores(trees.fit(df, BINARY, trees.extra_trees(1)), df), labels
    )


def test_max_leaves_splits_highest_gain_leaf_first(table, points, labels):
    model = trees.fit(table, BINARY, trees.decision_tree(max_leaves=7))
    nodes = to_sorted_pandas(trees.forest_nodes(model, table), "split_order")
    assert len(nodes) == 13 and (nodes.reaching == nodes.rows).all()

    def gain(mask, left):
        parent_impurity = mask.sum() * impurity(labels[mask], "gini")
        return parent_impurity - split_impurity(labels[mask], left, "gini")

    leaves = {1: np.ones(len(points), bool)}
    for node in nodes.dropna().itertuples():
        best = max(
            gain(mask, split)
            for mask in leaves.values()
            for split in candidate_splits(points[mask])
        )
        mask, left = (
            leaves.pop(node.node),
            points[:, int(node.feature[-2])] <= node.threshold,
        )
        assert gain(mask, left[mask]) == pytest.approx(best)
        leaves.update({2 * node.node: mask & left, 2 * node.node + 1: mask & ~left})


def test_rejects_boosted_model_too_large_to_broadcast(table, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_MODEL_BYTES", 50)
    with pytest.raises(TooLargeError, match="boosted"):
        trees.fit(table, BINARY, trees.gradient_boosting(1))
