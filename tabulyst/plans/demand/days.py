"""Daily demand curves, day type clustering and calendar breakdowns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    struct,
    transform,
    weekday,
    when,
)

from tabulyst.functions.arrays import squared_distance
from tabulyst.functions.dates import date_parts
from tabulyst.operators.cluster_choice import cluster_projection, k_sweep
from tabulyst.operators.clustering import cluster_summary, nearest_center
from tabulyst.operators.group_kmeans import fit_kmeans_per_group
from tabulyst.operators.grouping import breakdowns, group_mean_sd
from tabulyst.operators.joins import anti_join, join_lookup
from tabulyst.operators.kmeans import fit_kmeans
from tabulyst.operators.series import has_zero_mean, chunk_series, daily_curves
from tabulyst.operators.table import drop_incomplete_rows
from tabulyst.plans.demand.readings import (
    CLIENT_SERIES,
    FIRST_YEAR,
    LAST_YEAR,
    METER_SERIES,
    SEED,
    read_readings,
)
from tabulyst.sources.sinks import publish_tables
from tabulyst.support.storage import checkpoint

LARGEST_CLIENT = "MT_022"
DAY_TYPES = 3
SATURDAY = 5
DAY_TYPE_COUNTS = range(2, 21)
COUNT_GROUPINGS = (
    ("cluster", "year"),
    ("cluster", "day_name"),
    ("cluster", "month_name"),
    ("cluster", "year", "season"),
)


def meter_days(readings: DataFrame) -> DataFrame:
    """Build one demand curve per meter and day, with its ``mean_kw`` and ``std_kw``."""
    return daily_curves(readings, METER_SERIES).withColumnsRenamed(
        {"mean": "mean_kw", "std": "std_kw"}
    )


def complete_days(readings: DataFrame, client: str) -> DataFrame:
    """Return a client's :func:`meter_days` in the analysis period that have no missing intervals.

    Adds a ``curve_id`` column and checkpoints the result.
    """
    client_readings = readings.filter(
        (col("client") == client) & METER_SERIES.in_years(FIRST_YEAR, LAST_YEAR)
    )
    days = meter_days(client_readings).filter(col("filled") == METER_SERIES.slots)
    return checkpoint(days.withColumn("curve_id", concat_ws("/", "meter_id", "day")))


def run_day_type_analysis(
    readings: DataFrame, client: str, num_clusters: int = DAY_TYPES
) -> dict[str, DataFrame]:
    """Cluster a client's unscaled daily curves and count days by cluster and calendar period."""
    curves = complete_days(readings, client)
    centers = fit_kmeans(curves, "curve_id", "curve", [num_clusters], seed=SEED)[
        num_clusters
    ]
    clustered = checkpoint(
        curves.withColumn("cluster", nearest_center("curve", centers)["cluster"])
    )
    days = clustered.select("meter_id", "day", "cluster", "mean_kw", "std_kw")
    days = days.withColumns(date_parts("day"))
    daily_means = days.withColumnRenamed("mean_kw", "level")
    return {
        "days": days,
        "clusters": cluster_summary(clustered, "curve", "cluster"),
        "demand": group_mean_sd(daily_means, ["cluster"], "level"),
        "calendar_counts": breakdowns(
            days, COUNT_GROUPINGS, [count("*").alias("days")]
        ),
    }


def run_typical_day_analysis(
    readings: DataFrame, num_clusters: int = DAY_TYPES
) -> dict[str, DataFrame]:
    """Cluster complete daily curves with one k-means model per client, excluding idle clients."""
    in_analysis_period = CLIENT_SERIES.in_years(FIRST_YEAR, LAST_YEAR)
    first_year_kw = when(CLIENT_SERIES.in_years(FIRST_YEAR, FIRST_YEAR), col("kw"))
    idle_flags = (
        CLIENT_SERIES.on_grid(readings)
        .groupBy("client")
        .agg(has_zero_mean(first_year_kw))
    )
    clients = checkpoint(idle_flags.toDF("client", "idle"))
    meter_readings = readings.filter(in_analysis_period).withColumn(
        "meter", struct("client", "meter_id")
    )
    days = daily_curves(meter_readings, replace(METER_SERIES, key="meter"))
    complete_curves = days.filter(col("filled") == METER_SERIES.slots).select(
        "meter.*", "day", "curve"
    )
    curves = checkpoint(anti_join(complete_curves, clients.filter("idle"), "client"))

    models = checkpoint(
        fit_kmeans_per_group(curves, "client", "curve", num_clusters, seed=SEED)
    )
    distances = transform(
        "centers",
        lambda center, cluster: struct(
            squared_distance("curve", center).alias("squared_distance"),
            cluster.alias("cluster"),
        ),
    )
    clustered = join_lookup(curves, models, ["client"]).withColumn(
        "nearest", array_min(distances)
    )
    assignments = checkpoint(clustered.select("client", "meter_id", "day", "nearest.*"))
    cluster_stats = assignments.groupBy("client", "cluster").agg(
        count("*").alias("curves"),
        count_if(weekday("day") >= SATURDAY).alias("weekend_curves"),
        F.sum("squared_distance").alias("inertia"),
    )
    clusters = cluster_stats.join(models, "client").select(
        "client",
        "cluster",
        col("centers")[col("cluster")].alias("center"),
        "curves",
        "weekend_curves",
        F.sum("curves").over(Window.partitionBy("client")).alias("client_curves"),
        "inertia",
    )
    drop_reason = (
        when(col("idle"), "idle").otherwise("no complete day").alias("dropped_as")
    )
    dropped_clients = clients.join(models, "client", "left_anti").select(
        "client", drop_reason
    )
    return {
        "clusters": clusters,
        "days": assignments,
        "dropped_clients": dropped_clients,
    }


def load_typical_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return three typical daily curves per client, with total and weekend day counts for each.

    Publishes all tables from :func:`run_typical_day_analysis`.
    """
    return publish_tables(
        run_typical_day_analysis(read_readings(spark, data_dir)), output_dir
    )["clusters"]


def load_meter_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk each meter's readings by position into full arrays of 96 values for sequence models."""
    readings = drop_incomplete_rows(read_readings(spark, data_dir), ["kw"])
    timestamp_means = readings.groupBy(METER_SERIES.key, "ts").agg(
        avg("kw").alias("kw")
    )
    return chunk_series(timestamp_means, METER_SERIES, METER_SERIES.slots)


def load_daily_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's series into 96-value daily curves, with mean and standard deviation."""
    return meter_days(read_readings(spark, data_dir))


def load_calendar_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complete meter-days by year, season and weekday.

    Returns the count, mean and standard deviation of daily mean demand for each group.
    """
    days = meter_days(read_readings(spark, data_dir)).filter(
        col("filled") == METER_SERIES.slots
    )
    daily_means = days.withColumnRenamed("mean_kw", "level").withColumns(
        date_parts("day")
    )
    summary = group_mean_sd(daily_means, ["year", "season", "day_name"], "level")
    return summary.withColumnRenamed("rows", "meter_days")


def load_day_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the largest client's days into three day types and add calendar attributes.

    Publishes all tables from :func:`run_day_type_analysis`.
    """
    tables = run_day_type_analysis(read_readings(spark, data_dir), LARGEST_CLIENT)
    return publish_tables(tables, output_dir)["days"]


def load_day_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means with 2 to 20 clusters on the largest client's daily curves.

    Returns the inertia, second inertia and silhouette score for each cluster count.
    """
    curves = complete_days(read_readings(spark, data_dir), LARGEST_CLIENT)
    sweep = k_sweep(curves, "curve_id", "curve", DAY_TYPE_COUNTS, SEED)
    return sweep.withColumnRenamed("rows", "curves")


def load_day_count_sweep_approx(
    spark: SparkSession, data_dir: str, sample_per_cluster: int = 500
) -> DataFrame:
    """Run the cluster count sweep in linear time, returning an ``estimated_silhouette``.

    Each daily curve is compared with about ``sample_per_cluster`` curves from each cluster.
    """
    curves = complete_days(read_readings(spark, data_dir), LARGEST_CLIENT)
    sweep = k_sweep(
        curves, "curve_id", "curve", DAY_TYPE_COUNTS, SEED, sample_per_cluster
    )
    return sweep.withColumnsRenamed(
        {"rows": "curves", "silhouette": "estimated_silhouette"}
    )


def load_day_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the largest client's daily curves to 2D with PCA and t-SNE, for 3 and 4 clusters."""
    curves = complete_days(read_readings(spark, data_dir), LARGEST_CLIENT)
    projection = cluster_projection(
        curves, "curve_id", "curve", [DAY_TYPES, DAY_TYPES + 1], SEED
    )
    return (
        curves.select("curve_id", "meter_id", "day")
        .join(projection, "curve_id")
        .drop("curve_id")
    )
