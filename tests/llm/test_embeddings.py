import numpy as np
import pyarrow.parquet as pq
import pytest

from tabulyst.llm import embedding_dedup, neighbor_search, queries
from tabulyst.llm.components import find_local_roots
from tabulyst.llm.embedding_dedup import find_embedding_duplicates
from tabulyst.llm.embeddings import normalize_rows
from tabulyst.llm.kmeans_tree import KMeansTree
from tabulyst.llm.neighbor_search import VectorIndex
from tabulyst.support.settings import session_setting
from tests.comparison import rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 0.0]]


def test_tree_finds_nearest_neighbor_within_five_leaves(rng):
    points = normalize_rows(
        rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(0, 0.1, (2000, 16))
    )
    tree = KMeansTree.fit(points, branching=8, leaf_points=30, seed=0)
    leaves = tree.descend(points)
    orders = [list(tree.best_bins(point)) for point in points[::20]]
    assert set(orders[0]) == set(leaves) and len(orders[0]) == len(set(leaves)) > 60
    nearest = np.argsort(-points[::20] @ points.T)[:, 1]
    assert (
        np.mean([leaves[row] in order[:5] for row, order in zip(nearest, orders)])
        > 0.95
    )


def test_recall_and_scores_against_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_pylist()
    points = normalize_rows(np.array(table["embedding"].to_pylist(), float))
    cosines = points @ points.T - 3 * np.eye(len(points))
    actual = rows(queries.embedding_neighbors(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (q, r) for q in ids if q % 50 == 0 for r in range(1, 6)
    ]
    exact = np.array(
        [cosines[ids.index(query), ids.index(other)] for query, _, other, _ in actual]
    )
    np.testing.assert_allclose([row[3] for row in actual], exact, atol=1e-14)
    fifth_best = np.sort(cosines)[[ids.index(row[0]) for row in actual], -5]
    assert (exact >= fifth_best).mean() >= 0.9


def test_search_handles_edge_cases_and_skewed_leaf(frame, monkeypatch):
    monkeypatch.setattr(neighbor_search, "TILE_SIDE_VALUES", 40)
    records = [(n, [3.0, 4.0]) for n in range(100)] + [
        (1, [3.0, 4.0]),
        (None, [3.0, 4.0]),
    ]
    records += [(200, [1e200, 0.0]), (201, [1.0, 0.0]), (202, [1.0, 0.0, 0.0])]
    records += enumerate(INVALID_EMBEDDINGS, 300)
    df = frame([(*row, 7) for row in records], SCHEMA).withColumnRenamed(
        "label", "leaf"
    )
    actual = rows(VectorIndex.build(df).search(df, k=2))
    assert len(actual) == 2 * 102
    assert actual[:4] == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (1, 1, 0, 1.0),
        (1, 2, 2, 1.0),
    ]
    assert actual[-2:] == [(201, 1, 200, 1.0), (201, 2, 0, 0.6)]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_with_fewer_than_k_candidates(frame, size):
    df = frame([(n, [1.0, float(n)], 0) for n in range(size)], SCHEMA)
    assert len(rows(VectorIndex.build(df).search(df, k=5))) == size * (size - 1)


def test_dedup_matches_brute_force(vectors, rng, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    centers = normalize_rows(rng.normal(size=(150, 24)))
    points = centers[rng.integers(150, size=600) * (rng.random(600) > 0.4)]
    points = np.vstack([points + rng.normal(0, 0.03, points.shape), centers[[0] * 20]])
    labels = (rng.random(len(points)) < 0.2).astype(int)
    adjacency = (normalize_rows(points) @ normalize_rows(points).T >= 0.98) & (
        labels == labels[:, None]
    )
    roots = find_local_roots(len(points), *np.nonzero(adjacency))
    df = vectors(points, label=labels)
    result = find_embedding_duplicates(
        df, 0.98, "label", 8, 1e-7, id_column="id", vector="features"
    )
    ids = np.arange(len(points))
    assert rows(result) == list(
        zip(ids, adjacency.sum(axis=1) - 1, roots, roots == ids)
    )


def test_dedup_finds_pairs_across_batch_and_range_boundaries(
    spark, vectors, rng, many_partitions
):
    originals = normalize_rows(rng.normal(size=(500, 32)))
    copies = originals[[*range(100), *[0] * 60]]
    points = normalize_rows(
        np.vstack([originals, copies + rng.normal(0, 0.025, copies.shape)])
    )
    adjacency = points @ points.T >= 0.98
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "23"):
        result = find_embedding_duplicates(
            vectors(points), 0.98, None, 4, 1e-7, "id", "features"
        )
        actual = rows(result.drop("kept"))
    roots = find_local_roots(len(points), *np.nonzero(adjacency))
    assert actual == list(zip(range(len(points)), adjacency.sum(axis=1) - 1, roots))


def test_dedup_handles_edge_cases(frame):
    unit = [1.0, 0.0]
    records = [
        (1, unit, 0),
        (1, unit, 0),
        (2, [5.0, 0.1], 0),
        (None, unit, 0),
        (3, unit, 1),
    ]
    records += [(4, unit, None), (5, unit, None), (6, [1.0, 0.0, 0.0], 0)]
    records += [(n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS * 2, 7)]
    df = frame([(*row, "mine") for row in records], f"{SCHEMA}, node string")
    duplicates = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    singletons = [(n, 0, n, True) for n in range(3, 19)]
    assert (
        rows(find_embedding_duplicates(df, within="label")) == duplicates + singletons
    )


def test_dedup_handles_empty_input(frame):
    assert rows(find_embedding_duplicates(frame([], SCHEMA))) == []
