"""Segment clients by their normalised average daily load profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    isnull,
    posexplode,
    when,
)

from tabulyst.functions.arrays import squared_distance
from tabulyst.functions.dates import time_of_day
from tabulyst.operators.cluster_choice import cluster_projection, k_sweep
from tabulyst.operators.clustering import cluster_summary, nearest_center
from tabulyst.operators.kmeans import fit_kmeans
from tabulyst.operators.series import average_profiles, normalize_by_mean
from tabulyst.operators.table import drop_incomplete_rows
from tabulyst.plans.demand.readings import (
    CLIENT_SERIES,
    FIRST_YEAR,
    LAST_YEAR,
    METER_SERIES,
    READING_SCHEMA,
    SEED,
    TABLE,
    read_readings,
)
from tabulyst.sources.sinks import publish_tables
from tabulyst.sources.tables import table_path
from tabulyst.streaming import maintain_aggregate, replay
from tabulyst.support.storage import checkpoint, new_output_path

SEGMENTS = 6
SEGMENT_COUNTS = range(2, 21)


def client_profiles(readings: DataFrame) -> DataFrame:
    """Compute each client's average daily profile over both years.

    ``dropped_as`` holds the reason a client is excluded from segmentation, if any.
    """
    readings_in_range = readings.filter(CLIENT_SERIES.in_years(FIRST_YEAR, LAST_YEAR))
    profiles = average_profiles(
        readings_in_range, CLIENT_SERIES, CLIENT_SERIES.in_years(FIRST_YEAR, FIRST_YEAR)
    )
    drop_reason = (
        when(col("idle"), "idle")
        .when(col("filled") < CLIENT_SERIES.slots, "incomplete")
        .when(col("level") == 0, "zero mean")
    )
    return profiles.withColumn("dropped_as", drop_reason)


def run_segmentation_analysis(
    readings: DataFrame, num_segments: int = SEGMENTS
) -> dict[str, DataFrame]:
    """Cluster the normalised profiles and compute each one's squared distance to its centroid."""
    all_profiles = checkpoint(client_profiles(readings).drop("readings", "means"))
    profiles = _select_valid_profiles(all_profiles)
    centers = fit_kmeans(profiles, "client", "profile", [num_segments], seed=SEED)[
        num_segments
    ]
    cluster = nearest_center("profile", centers)["cluster"]
    assignments = checkpoint(profiles.withColumn("cluster", cluster))
    clusters = checkpoint(cluster_summary(assignments, "profile", "cluster"))
    # Safe to broadcast: the cluster summary has at most ``num_segments`` rows.
    client_segments = assignments.join(broadcast(clusters), "cluster").select(
        "client",
        "mean_kw",
        "cluster",
        col("size").alias("cluster_size"),
        squared_distance("profile", "center").alias("squared_distance"),
    )
    return {
        "segments": client_segments,
        "clusters": clusters,
        "profiles": profiles,
        "dropped_clients": all_profiles.select("client", "dropped_as").dropna(),
    }


def maintain_yearly_profiles(readings: DataFrame, folder: str) -> DataFrame:
    """Incrementally update average daily profiles per client and year from a stream of readings."""
    slot = (col("step") % CLIENT_SERIES.slots).alias("slot")
    slot_stats = CLIENT_SERIES.on_grid(readings).groupBy(
        "client", CLIENT_SERIES.year.alias("year"), slot
    )
    slot_stats = slot_stats.agg(
        count("kw").alias("readings"), avg("kw").alias("mean_kw")
    )
    time_of_day = CLIENT_SERIES.slot_label("slot").alias("time_of_day")
    yearly_profiles = maintain_aggregate(
        slot_stats.filter("readings > 0"), ["client", "year", "slot"], folder
    )
    return yearly_profiles.select("client", "year", time_of_day, "readings", "mean_kw")


def load_average_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and mean-normalised daily profiles, one row per active client and quarter hour."""
    active_profiles = client_profiles(read_readings(spark, data_dir)).filter(
        ~col("idle")
    )
    exploded_slots = posexplode(arrays_zip("readings", "means", "profile")).alias(
        "slot", "cell"
    )
    return active_profiles.select("client", exploded_slots).select(
        "client",
        CLIENT_SERIES.slot_label("slot").alias("time_of_day"),
        col("cell.readings"),
        col("cell.means").alias("mean_kw"),
        col("cell.profile").alias("normalized"),
    )


def load_meter_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's raw and mean-normalised average daily profile.

    Profiles use each meter's own reading times, so hourly meters are supported too.
    """
    readings = drop_incomplete_rows(read_readings(spark, data_dir), ["kw"])
    by_time = readings.groupBy(METER_SERIES.key, time_of_day("ts").alias("time_of_day"))
    means = by_time.agg(avg("kw").alias("mean_kw"))
    return normalize_by_mean(means, [METER_SERIES.key], "mean_kw", "normalized")


def load_client_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster clients into six segments based on their 15-minute demand readings.

    Publishes all tables returned by :func:`run_segmentation_analysis`.
    """
    return publish_tables(
        run_segmentation_analysis(read_readings(spark, data_dir)), output_dir
    )["segments"]


def load_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia, second inertia and silhouette score for 2 to 20 client segments."""
    sweep = k_sweep(
        _load_checkpointed_profiles(spark, data_dir),
        "client",
        "profile",
        SEGMENT_COUNTS,
        SEED,
    )
    return sweep.withColumnRenamed("rows", "curves")


def load_segment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project client profiles to 2D with PCA and t-SNE to compare five and six segments."""
    profiles = _load_checkpointed_profiles(spark, data_dir)
    return cluster_projection(
        profiles, "client", "profile", [SEGMENTS - 1, SEGMENTS], SEED
    )


def load_stream_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored readings into average daily profiles per client and year.

    Rerunning with the same ``output_dir`` resumes from the last checkpoint.
    """
    folder = output_dir or new_output_path(spark, "profiles")
    readings = replay(spark, table_path(data_dir, TABLE), READING_SCHEMA, folder)
    return maintain_yearly_profiles(readings, folder)


def _select_valid_profiles(profiles: DataFrame) -> DataFrame:
    valid_profiles = profiles.filter(isnull("dropped_as"))
    return valid_profiles.select("client", col("level").alias("mean_kw"), "profile")


def _load_checkpointed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        _select_valid_profiles(client_profiles(read_readings(spark, data_dir)))
    )
