import numpy as np
import pandas as pd
import pytest

from tabulyst.plans import demand, sql_statements
from tests import brute_force
from tests.comparison import to_sorted_pandas, run_sql


@pytest.fixture(scope="module")
def profiles(sample_dir):
    """One row of 96 normalized load values per client eligible for segmentation."""
    pdf = run_sql(sql_statements()["load_average_profiles"], sample_dir).to_pandas()
    return pdf.pivot(
        index="client", columns="time_of_day", values="normalized"
    ).dropna()


def distances_to_cluster_means(curves, clusters):
    centroids = pd.DataFrame(curves).groupby(clusters.values).mean().values
    distances = brute_force.squared_distances(curves, centroids)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    return distances[np.arange(len(curves)), clusters]


def total_squares(curves):
    return curves.var(axis=0).sum() * len(curves)


def test_six_segments_explain_profile_variance(
    spark, sample_dir, profiles, output_dir, report
):
    result = to_sorted_pandas(
        demand.load_client_segments(spark, sample_dir, output_dir), "client"
    )
    assert result.client.tolist() == profiles.index.tolist()
    distances = distances_to_cluster_means(profiles.values, result.cluster)
    np.testing.assert_allclose(result.squared_distance, distances, atol=1e-9)
    assert distances.sum() < 0.12 * total_squares(profiles.values)
    assert sorted(report("clusters")["size"]) == sorted(result.cluster.value_counts())
    assert set(report("dropped_clients").dropped_as) == {"idle", "incomplete"}


def test_cluster_count_sweep_silhouette_peaks_near_six(spark, sample_dir, profiles):
    sweep = to_sorted_pandas(
        demand.load_cluster_count_sweep(spark, sample_dir), "k"
    ).set_index("k")
    assert sweep.centers.map(len).to_dict() == {k: k for k in range(2, 21)}
    assert sweep.inertia.loc[6:].max() < 0.12 * total_squares(profiles.values)
    assert abs(sweep.silhouette.idxmax() - 6) <= 2


def test_segment_projections_preserve_clusters(spark, sample_dir, profiles):
    result = to_sorted_pandas(
        demand.load_segment_projection(spark, sample_dir), "client"
    )
    expected = brute_force.principal_coordinates(profiles.values, 2)
    np.testing.assert_allclose(result[["pc1", "pc2"]], expected, atol=1e-9)
    distances_to_cluster_means(profiles.values, result.cluster_5)
    embedding = result[["tsne_x", "tsne_y"]].values
    assert brute_force.neighbor_agreement(embedding, result.cluster_6.values) >= 0.85


def test_three_day_types_explain_largest_client_variance(
    spark, sample_dir, output_dir, report
):
    days = to_sorted_pandas(demand.load_day_types(spark, sample_dir, output_dir), "day")
    daily_curves = run_sql(
        sql_statements()["load_daily_curves"], sample_dir
    ).to_pandas()
    curves = np.stack(days.merge(daily_curves, on=["meter_id", "day"]).curve)
    np.testing.assert_allclose(days.std_kw, curves.std(axis=1))
    inertia = distances_to_cluster_means(curves, days.cluster).sum()
    assert inertia < 0.1 * total_squares(curves)
    assert set(report("calendar_counts").groupby("breakdown").days.sum()) == {len(days)}

    exact = demand.load_day_count_sweep(spark, sample_dir).where("k = 3").first()
    assert (exact.curves, exact.inertia) == pytest.approx((len(days), inertia))
    sampled = (
        demand.load_day_count_sweep_approx(spark, sample_dir, 20).where("k = 3").first()
    )
    assert 0 < abs(sampled.estimated_silhouette - exact.silhouette) < 0.05


def test_approx_quartiles_are_within_rank_error(spark, odd_dir):
    readings = pd.read_parquet(f"{odd_dir}/load_readings.parquet").dropna()
    years = (readings.ts - pd.Timedelta(minutes=15)).dt.year
    for row in demand.load_quartiles_approx(spark, odd_dir).collect():
        values = readings.kw[years == row.year]
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_typical_days_are_clustered_per_client(spark, sample_dir, output_dir, report):
    clusters = to_sorted_pandas(
        demand.load_typical_days(spark, sample_dir, output_dir), "client", "cluster"
    )
    daily_curves = run_sql(
        sql_statements()["load_daily_curves"], sample_dir
    ).to_pandas()
    days = report("days").merge(daily_curves, on=["meter_id", "day"], validate="1:1")
    for client, client_days in days.groupby("client"):
        curves = np.stack(client_days.curve)
        client_clusters = clusters[clusters.client == client]
        distances = brute_force.squared_distances(
            curves, np.stack(client_clusters.center)
        )
        assert len(client_clusters) == min(3, len(np.unique(curves, axis=0)))
        assert np.array_equal(distances.argmin(axis=1), client_days.cluster)
        assert (
            client_clusters.curves.tolist() == np.bincount(client_days.cluster).tolist()
        )
        assert set(client_clusters.client_curves) == {len(client_days)}
        inertia = distances_to_cluster_means(curves, client_days.cluster).sum()
        assert client_clusters.inertia.sum() == pytest.approx(
            inertia, rel=1e-6, abs=1e-3
        )
    assert clusters.weekend_curves.sum() == sum(day.weekday() >= 5 for day in days.day)
    dropped = report("dropped_clients")
    assert "idle" in set(dropped.dropped_as) and not set(dropped.client) & set(
        clusters.client
    )


def test_day_projection_preserves_clusters(spark, sample_dir):
    days = to_sorted_pandas(demand.load_day_projection(spark, sample_dir), "day")
    embedding = days[["tsne_x", "tsne_y"]].values
    assert brute_force.neighbor_agreement(embedding, days.cluster_3.values) > 0.85
