import time

import numpy as np
import pytest

from tabulyst.operators import trees
from tabulyst.operators.trees import branches
from tabulyst.operators.trees.nodes import (
    Nodes,
    cast_thresholds,
    descend,
    find_leaves,
    new_roots,
    prune_to_paths,
)
from tabulyst.operators.trees.splitting import (
    Sample,
    histogram_cell_indices,
    count_cells,
    build_histogram,
)
from tests.memory import measure_peak_memory

BINARY = trees.Task("id", "features", "label")


def trees_equal(left, right):
    return all(map(np.array_equal, left.trees, right.trees))


def test_batched_training_builds_same_forest_and_cleans_up_shuffle_files(
    vectors, rng, monkeypatch, shuffle_bytes
):
    points = rng.random((2000, 40))
    df = vectors(points, label=rng.integers(0, 2, len(points)))
    training_set = trees.TrainingSet.prepare(df, BINARY)
    unbatched_forest = trees.fit_on(training_set, trees.extra_trees(16))
    monkeypatch.setattr(branches, "WAVE_BUNDLES_PER_CORE", 1)
    assert trees_equal(
        trees.fit_on(training_set, trees.extra_trees(16)), unbatched_forest
    )
    # Poll because executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while shuffle_bytes() >= 2 * points.nbytes:
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_serialization_compresses_sparse_bins(rng):
    bins = (rng.integers(1, 17, (500, 784)) * (rng.random((500, 784)) < 0.18)).astype(
        np.uint8
    )
    assert len(branches.serialize_payload(bins)) < 0.3 * bins.nbytes


def grow_branches_with_peak_memory(rows, roots, depth):
    """Grow subtrees on random binned features and return the nodes and peak memory in bytes."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 64, (rows, 23), np.uint8)
    root_ids = rng.integers(0, roots, rows)
    sample = Sample(np.arange(rows), rng.integers(0, 2, rows), None)
    root_nodes = new_roots(roots, 2, np.uint8)
    learner = trees.decision_tree(max_depth=depth)
    (_, nodes), peak_bytes = measure_peak_memory(
        branches._grow_local_subtrees,
        root_nodes,
        learner,
        2,
        6,
        bins,
        root_ids,
        sample,
        rng,
    )
    return nodes, peak_bytes


def test_wide_level_split_uses_bounded_memory_and_matches_unbatched(monkeypatch):
    nodes, peak_bytes = grow_branches_with_peak_memory(
        rows=150_000, roots=5000, depth=2
    )
    assert peak_bytes < 150 << 20
    monkeypatch.setattr(branches, "MAX_RUN_CELLS", 1 << 40)
    unbatched_nodes, _ = grow_branches_with_peak_memory(
        rows=150_000, roots=5000, depth=2
    )
    assert all(map(np.array_equal, nodes, unbatched_nodes))


def test_payload_contains_only_bins_labels_and_counts(rng):
    num_rows = 5000
    block = {
        "bins": rng.integers(0, 64, (num_rows, 9), np.uint8),
        "label": rng.integers(300, 19_000, num_rows).astype(float),
        "key": rng.integers(1 << 63, size=num_rows),
    }
    bundles = branches.SubtreeBundles(new_roots(1, 2, np.uint8), np.zeros(1, np.int32))
    sample = Sample(
        np.arange(num_rows), block["label"], rng.integers(1, 4, num_rows).astype(float)
    )
    [payload] = branches.build_bundle_payloads(bundles, block, lambda *_: sample)
    assert payload.nbytes < 12 * num_rows
    [(_, restored)] = branches._iter_leaf_samples(
        bundles, 0, *branches._deserialize_payloads(payload["parcel"])
    )
    assert all(map(np.array_equal, restored, sample))


def test_large_node_histogram_uses_bounded_memory():
    nodes, peak_bytes = grow_branches_with_peak_memory(rows=250_000, roots=1, depth=1)
    assert nodes[-1][0].sum() == 250_000 and peak_bytes < 30 << 20


def test_weighted_and_unweighted_tree_samples_are_merged():
    bundles = branches.SubtreeBundles(new_roots(2, 2, np.uint8), np.zeros(2, np.int32))
    block = {"bins": np.zeros((2, 1), np.uint8), "label": np.arange(2)}
    counts = [(2, {0: np.array([1, 1], np.uint8), 1: np.array([3, 1], np.uint8)})]
    [(_, sample)] = branches._merged(
        branches._iter_leaf_samples(bundles, 0, block, counts), limit=10
    )
    assert sample.weight.tolist() == [1, 1, 3, 1]


def grow_extra_trees_branches(values, labels, sample_weight, **settings):
    """Grow five extra-trees subtrees.

    Passing sample weights selects the histogram-based code path, even if they are all 1.
    """
    rows = np.arange(len(labels))
    num_classes = int(labels.max()) + 1
    root_nodes = new_roots(5, num_classes, np.float64)
    np.add.at(root_nodes.stats, (rows % 5, labels), 1)
    learner = trees.extra_trees(5, **settings)
    sample = Sample(rows, labels, sample_weight)
    rng = np.random.default_rng(1)
    return Nodes(
        *branches._grow_local_subtrees(
            root_nodes, learner, num_classes, 1, values, rows % 5, sample, rng
        )[1]
    )


@pytest.mark.parametrize("storage", [np.uint8, np.int16, np.float32, np.float64])
@pytest.mark.parametrize(
    ("classes", "settings"),
    [
        (2, {}),
        (3, {"criterion": "entropy", "min_leaf": 4}),
        (2, {"max_features": None}),
    ],
)
def test_extra_trees_subtrees_match_with_and_without_histograms(
    rng, monkeypatch, storage, classes, settings
):
    values = (200 * rng.random((2000, 9)) ** 4 * (rng.random((2000, 9)) < 0.4)).astype(
        storage
    )
    labels = rng.integers(0, classes, len(values))
    histogram_nodes = grow_extra_trees_branches(
        values, labels, np.ones(len(labels)), **settings
    )
    monkeypatch.delattr(branches._TaskScanner, "histogram")
    assert all(
        map(
            np.array_equal,
            grow_extra_trees_branches(values, labels, None, **settings),
            histogram_nodes,
        )
    )


def test_columnar_traversal_matches_stepwise_traversal(rng):
    values = np.asfortranarray(rng.lognormal(0, 2, (30_000, 6)), np.float32)
    nodes = grow_extra_trees_branches(values, rng.integers(0, 2, len(values)), None)
    for rows in (np.arange(len(values)), np.arange(0, len(values), 7), np.arange(0)):
        expected = descend(nodes, values, rows, 2, nodes.size)
        assert np.array_equal(find_leaves(nodes, values, rows, 2), expected)


def test_downcasting_thresholds_preserves_split_decisions():
    values = np.array([-3e38, -1, 0, 1e-45, 0.1, 1, 3e38], np.float32)
    values_f64 = values.astype(np.float64)
    adjacent_floats = [
        np.nextafter(values_f64, direction) for direction in (-np.inf, np.inf)
    ]
    thresholds = np.concatenate([values_f64, *adjacent_floats, [-1e300, 1e300, np.inf]])
    assert np.array_equal(
        values[:, None] > cast_thresholds(thresholds, np.float32),
        values_f64[:, None] > thresholds,
    )


def test_pruning_keeps_only_paths_to_target_nodes(rng):
    values = rng.random((3000, 6))
    rows = np.arange(3000)
    nodes = grow_extra_trees_branches(values, rng.integers(0, 2, len(values)), None)
    leaves = find_leaves(nodes, values, rows, 0)
    pruned = prune_to_paths(nodes, leaves[:1])
    assert pruned.is_split.sum() == nodes.depth[leaves[0]]
    assert np.array_equal(
        find_leaves(pruned, values, rows, 0) == leaves[0], leaves == leaves[0]
    )


@pytest.mark.parametrize("classes", [0, 3])
@pytest.mark.parametrize(
    "features", [np.tile(np.arange(5), (2, 1)), np.array([[4, 0], [1, 3]])]
)
def test_count_cells_matches_direct_histogram_on_large_input(rng, classes, features):
    bins = rng.integers(0, 8, (5, 140_000), np.uint8).T
    rows = np.arange(0, 140_000, 2)
    sample = Sample(rows, rng.integers(0, 3, len(rows)), rng.random(len(rows)))
    node_ids = rng.integers(0, 2, len(rows))
    cell_indices = histogram_cell_indices(bins, rows, node_ids, 3, features)
    expected = build_histogram(cell_indices, sample, features.size << 3, classes)
    np.testing.assert_allclose(
        count_cells(3, classes, bins, sample, node_ids, features), expected
    )
