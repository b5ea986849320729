import numpy as np
import pytest

from tabulyst.operators import cluster_choice, group_kmeans, kmeans
from tests import brute_force
from tests.comparison import to_sorted_pandas, rows

CENTERS = np.array([[0.0, 0], [0, 10], [12, 12], [90, 90]])


@pytest.fixture
def blobs(rng):
    """Generate three blobs (one mostly duplicates of its center) and a distant two-point blob."""
    points = CENTERS.repeat([300, 150, 100, 2], axis=0)
    points[200:] += rng.normal(0, 0.5, (352, 2))
    return points


def test_kmeans_finds_small_distant_cluster(vectors, blobs):
    centers = kmeans.fit_kmeans(vectors(blobs + 1e7), "id", "features", [1, 4])
    np.testing.assert_allclose(centers[1] - 1e7, [blobs.mean(axis=0)], atol=1e-6)
    np.testing.assert_allclose(centers[4] - 1e7, CENTERS, atol=0.8)


def test_kmeans_is_independent_of_partitioning(vectors, rng):
    points_df = vectors(rng.normal(size=(200, 3)))
    first, second = (
        kmeans.fit_kmeans(df, "id", "features", [3], starts=2)[3]
        for df in (points_df, points_df.repartition(7))
    )
    np.testing.assert_allclose(first, second)


def test_cluster_count_is_capped_by_distinct_vectors(vectors):
    df = vectors([[1.0], [1.0], [5.0]])
    assert kmeans.fit_kmeans(df, "id", "features", [3])[3].tolist() == [[1], [5]]
    assert len(kmeans.fit_kmeans(df.limit(0), "id", "features", [3])[3]) == 0


def test_k_sweep_metrics_match_returned_centers(vectors, blobs):
    sweep = to_sorted_pandas(
        cluster_choice.k_sweep(vectors(blobs), "id", "features", [2, 4, 11, 999]), "k"
    )
    assert sweep.k.tolist() == [2, 4, 11]
    for row in sweep.itertuples():
        distances = brute_force.squared_distances(blobs, np.stack(row.centers))
        silhouette = brute_force.silhouettes(blobs, distances.argmin(axis=1)).mean()
        expected = (*np.sort(distances)[:, :2].sum(axis=0), silhouette)
        assert row.rows == len(blobs)
        assert (row.inertia, row.second_inertia, row.silhouette) == pytest.approx(
            expected
        )


def test_kmeans_finds_k_nonempty_clusters_despite_duplicates(vectors):
    values = np.array([0] * 30_000 + [50, 1000] * 100 + list(np.arange(1, 11) / 10))[
        :, None
    ]
    for k, centers in kmeans.fit_kmeans(
        vectors(values), "id", "features", [6, 12, 13]
    ).items():
        assert (
            len(np.unique(np.abs(values - centers.T).argmin(axis=1)))
            == len(centers)
            == k
        )


def test_empty_cluster_is_reseeded():
    points = np.array([[0.0], [1.0], [10.0]])
    seeds = [np.array([[4.0], [500.0]])]
    [centers], _ = kmeans.lloyd(
        lambda fits: kmeans.cluster_totals(fits, points), seeds, points, 0
    )
    assert centers.tolist() == [[0.5], [10]]


def test_kmeans_per_group_handles_skewed_group_sizes(vectors, blobs, monkeypatch):
    monkeypatch.setattr(group_kmeans, "SLICE_VALUES", 200)
    points = np.vstack(
        [blobs, CENTERS.repeat(2, axis=0) + [[1], [-1]] * 4, [[7, 7]] * 3]
    )
    df = vectors(points, owner=["large"] * len(blobs) + ["small"] * 8 + ["copies"] * 3)
    centers = dict(
        group_kmeans.fit_kmeans_per_group(df, "owner", "features", 4).collect()
    )
    means = [blob.mean(axis=0) for blob in np.split(blobs, [300, 450, 550])]
    np.testing.assert_allclose(centers.pop("large"), means)
    assert centers == {"small": CENTERS.tolist(), "copies": [[7, 7]]}
