"""Quality metrics and 2D projections for choosing the number of clusters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, xxhash64

from tabulyst.operators.clustering import inertias, nearest_center
from tabulyst.operators.distance import silhouettes
from tabulyst.operators.joins import concat_columns
from tabulyst.operators.kmeans import fit_kmeans
from tabulyst.operators.manifold import tsne
from tabulyst.operators.pca import fit_pca
from tabulyst.operators.table import array_to_columns, wide_to_long
from tabulyst.support.parallel import run_concurrently, ensure_min_partitions
from tabulyst.support.small import small_frame
from tabulyst.support.storage import checkpoint

SWEEP_SCHEMA = (
    "k int, rows bigint, centers array<array<double>>, inertia double, second_inertia double, "
    "silhouette double"
)


def k_sweep(
    df: DataFrame,
    id_column: str,
    features: str,
    ks: Iterable[int],
    seed: int = 0,
    sample_per_cluster: int | None = None,
) -> DataFrame:
    """Fit k-means for each ``k`` and return its centers, both inertias and mean silhouette score.

    The silhouette is exact unless ``sample_per_cluster`` limits the rows compared per cluster.
    A ``k`` is skipped unless it is below the number of distinct vectors. ``df`` is read repeatedly.
    """
    spark = df.sparkSession
    num_distinct = df.select(xxhash64(features)).distinct().count()
    ks = [k for k in ks if k < num_distinct]
    if not ks:
        return small_frame(spark, [], SWEEP_SCHEMA)
    centers = fit_kmeans(df, id_column, features, ks, seed=seed)
    nearest = {str(k): nearest_center(features, centers[k]) for k in ks}
    assigned = checkpoint(
        ensure_min_partitions(df.select(id_column, features)).withColumns(nearest)
    )

    k = col("clustering").cast("int").alias("k")
    distances = wide_to_long(assigned, list(nearest), "clustering", "nearest")
    inertia_df = distances.groupBy(k).agg(
        count("*").alias("rows"), *inertias("nearest")
    )
    labelled = assigned.withColumns({name: col(name)["cluster"] for name in nearest})
    silhouette_df = silhouettes(
        labelled, id_column, features, list(nearest), sample_per_cluster, seed
    )
    silhouette_df = silhouette_df.groupBy(k).agg(avg("silhouette").alias("silhouette"))
    center_rows = [
        (num_clusters, centers[num_clusters].tolist()) for num_clusters in ks
    ]
    return (
        small_frame(spark, center_rows, "k int, centers array<array<double>>")
        .join(inertia_df, "k")
        .join(silhouette_df, "k")
        .select("k", "rows", "centers", "inertia", "second_inertia", "silhouette")
    )


def cluster_projection(
    df: DataFrame, id_column: str, features: str, ks: Sequence[int], seed: int = 0
) -> DataFrame:
    """Return each row's cluster labels and its PCA and t-SNE coordinates.

    The columns are ``cluster_<k>`` for each ``k``, ``pc1``, ``pc2``, ``tsne_x`` and ``tsne_y``.
    """
    centers, pca_model, tsne_df = run_concurrently(
        df.sparkSession,
        [
            partial(fit_kmeans, df, id_column, features, ks, seed=seed),
            partial(fit_pca, df, features, components=2),
            partial(tsne, df, id_column, features, seed=seed),
        ],
    )
    labels = (
        nearest_center(features, centers[k])["cluster"].alias(f"cluster_{k}")
        for k in ks
    )
    pca_df = df.select(id_column, *labels, pca_model.project(features).alias("pc"))
    pca_df = array_to_columns(pca_df, "pc", ["pc1", "pc2"])
    return concat_columns(
        pca_df, tsne_df.toDF(id_column, "tsne_x", "tsne_y"), id_column
    )
