import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabulyst.operators import trees
from tabulyst.operators.trees import branches, fitting, voting
from tests.comparison import to_sorted_pandas

BINARY = trees.Task("id", "features", "label")


def test_stored_forest_scoring_does_not_replicate_rows_per_tree(
    vectors, rng, monkeypatch, shuffle_bytes
):
    monkeypatch.setattr(fitting, "MAX_MODEL_BYTES", 0)
    points = rng.random((4000, 40))
    df = vectors(points, label=rng.integers(0, 2, len(points)))
    model = trees.fit(df.where("id < 100"), BINARY, trees.extra_trees(32))
    assert len(model.transform(df).select("id", "score").collect()) == len(points)
    assert shuffle_bytes() < 5 * points.nbytes


def test_stored_and_collected_tree_scores_match_at_every_depth(
    vectors, rng, monkeypatch
):
    df = vectors(rng.random((900, 4)), label=rng.integers(0, 2, 900))
    data = trees.TrainingSet.prepare(df, BINARY, [col("id") < 600, col("id") >= 300])
    variants = [trees.decision_tree(max_depth=depth) for depth in (30, 1, 2, 4, 7, 11)]
    monkeypatch.setattr(fitting, "MAX_BUNDLE_ROWS", 1200)
    monkeypatch.setattr(voting, "STRIP_ROWS", 100)
    collected = trees.fit_on(data, *variants)
    monkeypatch.setattr(fitting, "MAX_MODEL_BYTES", 0)
    stored = trees.fit_on(data, *variants)
    expected, actual = (
        to_sorted_pandas(model.transform_all(df), "id", "subset", "variant").score
        for model in (collected, stored)
    )
    assert len(actual) == 900 * 12 and np.array_equal(actual, expected)
    assert stored.transform_all(df.limit(0)).count() == 0


def test_single_slice_input_scans_stored_forest_once(vectors, rng, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_MODEL_BYTES", 0)
    df = vectors(rng.random((300, 4)), label=rng.integers(0, 2, 300))
    model = trees.fit(df, BINARY, trees.extra_trees(2))
    original_stream_past = voting.stream_past
    slice_counts = []

    def stream_past_spy(blocks, *args):
        slice_counts.append(blocks.count())
        return original_stream_past(blocks, *args)

    monkeypatch.setattr(voting, "stream_past", stream_past_spy)
    assert model.transform(df).where("score = label").count() == 300
    assert slice_counts == [1]


@pytest.mark.parametrize("classes", [2, 3])
def test_votes_column_is_pruned_from_exploded_rows(vectors, rng, capsys, classes):
    df = vectors(rng.random((50, 2)), label=rng.integers(0, classes, 50))
    data = trees.TrainingSet.prepare(df, trees.Task("id", "features", "label", classes))
    model = trees.fit_on(
        data, *(trees.decision_tree(max_depth=depth) for depth in (1, 2))
    )
    model.transform_all(df).explain()
    plan = capsys.readouterr().out
    [passthrough_columns] = re.findall(
        r"Generate .*, \[(.*)\], (?:true|false), \[", plan
    )
    assert "_votes" not in passthrough_columns and plan.count("ArrowEvalPython") == 1
