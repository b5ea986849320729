import numpy as np

from tabulyst.operators import kmeans


def test_driver_collects_one_set_of_totals_regardless_of_task_count(
    vectors, rng, monkeypatch
):
    points = rng.random((600, 96))
    points_df = vectors(points).repartition(6)
    fits = list(rng.random((100, 10, 96)))
    blocks = kmeans._pack_blocks(
        points_df, "id", "features", 0, distances_per_pass=10**9, width=96
    )
    original_to_arrow = type(points_df).toArrow
    collected = []

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(points_df), "toArrow", to_arrow_spy)
    totals = kmeans._aggregate_cluster_totals(blocks, fits)
    np.testing.assert_allclose(totals, kmeans.cluster_totals(fits, points))
    assert (
        blocks.partitions == 6
        and sum(table.nbytes for table in collected) < 1.1 * totals.nbytes
    )
