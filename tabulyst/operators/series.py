"""Time series of interval readings in long format: slices, coverage, profiles and daily curves."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    avg,
    coalesce,
    collect_list,
    concat,
    count_if,
    date_add,
    explode,
    flatten,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tabulyst.functions.arrays import array_count, array_mean, array_std
from tabulyst.functions.columns import ColumnOrName, col
from tabulyst.functions.dates import format_time_of_day, date_parts, day_label
from tabulyst.functions.numeric import finite_or_null, integer_divide
from tabulyst.operators.joins import anti_join, join_lookup
from tabulyst.operators.ordering import head, tail, with_position
from tabulyst.support.storage import checkpoint

MINUTES_PER_DAY = 24 * 60
ORIGIN = datetime.min
SLOTS_PER_CHUNK = 8
# Treat a sum as 0 if it is within this fraction of the sum of absolute values, so that the result
# does not depend on summation order.
CANCELLATION_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Series:
    """Column names and interval length of a long-format table of readings.

    ``ts`` is a timestamp without time zone that marks the *end* of an interval, so a reading at
    midnight belongs to the previous day, and at midnight on 1 January to the previous year.
    """

    key: str
    ts: str
    value: str
    step_minutes: int = 15

    def __post_init__(self) -> None:
        if self.step_minutes <= 0 or MINUTES_PER_DAY % self.step_minutes:
            raise ValueError("a day must be a whole number of steps")

    @property
    def slots(self) -> int:
        """The number of intervals in a day."""
        return MINUTES_PER_DAY // self.step_minutes

    @property
    def day(self) -> Column:
        """The day that a reading belongs to."""
        return (col(self.ts) - lit(timedelta(minutes=self.step_minutes))).cast("date")

    @property
    def year(self) -> Column:
        """The year that a reading belongs to."""
        return F.year(self.day)

    def on_grid(self, df: DataFrame) -> DataFrame:
        """Add the time grid index ``step``, which is a multiple of ``slots`` at midnight.

        A value becomes null unless it is finite and its timestamp aligns exactly with the grid.
        """
        step_duration = lit(timedelta(minutes=self.step_minutes))
        elapsed_df = df.withColumn(
            "step", col(self.ts) - _timestamp_ntz_literal(ORIGIN)
        )
        step = integer_divide("step", step_duration)
        value = when(F.col("step") == step_duration * step, finite_or_null(self.value))
        return elapsed_df.withColumns({"step": step, self.value: value})

    def in_years(self, first_year: int, last_year: int) -> Column:
        """Match readings in an inclusive year range, with a predicate that allows pushdown."""
        step = timedelta(minutes=self.step_minutes)
        start = datetime(first_year, 1, 1) + step
        end = datetime(last_year + 1, 1, 1) + step
        return (col(self.ts) >= _timestamp_ntz_literal(start)) & (
            col(self.ts) < _timestamp_ntz_literal(end)
        )

    def slot_label(self, steps: ColumnOrName) -> Column:
        """Format the time ``steps`` intervals after midnight as ``HH:mm:ss``."""
        return format_time_of_day(col(steps) * (60 * self.step_minutes))


def time_slice(df: DataFrame, ts: str, start: datetime, end: datetime) -> DataFrame:
    """Return the rows from ``start`` to ``end`` inclusive, without time zone conversion."""
    return df.filter(
        col(ts).between(_timestamp_ntz_literal(start), _timestamp_ntz_literal(end))
    )


def calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a date dimension with one row per ``day`` from ``start`` to ``end`` inclusive."""
    days_df = spark.range(1).select(
        explode(sequence(lit(start), lit(end))).alias("day")
    )
    return days_df.withColumns({"day_label": day_label("day"), **date_parts("day")})


def head_tail_readings(df: DataFrame, series: Series, k: int) -> DataFrame:
    """Return the ``k`` earliest and latest distinct timestamps of each series.

    ``side`` is 'head' or 'tail', and ``place`` is the rank from that end. ``readings`` and ``mean``
    aggregate the rows at each timestamp. These timestamps fall within the first and last ``k``
    days with data, so only the rows of those days are shuffled.
    """
    key_cols = [series.key]
    dated_df = df.withColumn("_day", series.day)
    days_df = checkpoint(dated_df.select(series.key, "_day").distinct())
    boundary_days_df = head(days_df, k, ["_day"], key_cols).union(
        tail(days_df, k, ["_day"], key_cols)
    )
    timestamps_df = checkpoint(
        join_lookup(
            dated_df,
            boundary_days_df.drop("place").distinct(),
            [*key_cols, "_day"],
            "left_semi",
        )
        .groupBy(series.key, series.ts)
        .agg(
            F.count("*").alias("readings"),
            avg(finite_or_null(series.value)).alias("mean"),
        )
    )
    head_df = head(timestamps_df, k, [series.ts], key_cols).withColumn(
        "side", lit("head")
    )
    return head_df.union(
        tail(timestamps_df, k, [series.ts], key_cols).withColumn("side", lit("tail"))
    )


def has_zero_mean(value: ColumnOrName) -> Column:
    """Return an aggregate that checks if the finite values average 0; false if there are none."""
    return _is_near_zero_sum(
        F.sum(finite_or_null(value)), F.sum(F.abs(finite_or_null(value)))
    )


def yearly_coverage(df: DataFrame, series: Series) -> DataFrame:
    """Compute each year's coverage in ``days`` and its counts of ``series`` and ``idle`` series.

    ``days`` is the number of distinct timestamps divided by the number of intervals per day.
    """
    readings_df = df.withColumn("year", series.year)
    timestamps_df = df.select(col(series.ts)).distinct().withColumn("year", series.year)
    days_df = timestamps_df.groupBy("year").agg(
        (F.count("*") / series.slots).alias("days")
    )
    activity_df = readings_df.groupBy("year", col(series.key)).agg(
        has_zero_mean(series.value).alias("idle")
    )
    counts_df = activity_df.groupBy("year").agg(
        F.count("*").alias("series"), count_if("idle").alias("idle")
    )
    return days_df.join(counts_df, "year")


def idle_series(df: DataFrame, series: Series) -> DataFrame:
    """Return the keys of the series whose finite values average 0."""
    activity_df = df.groupBy(col(series.key)).agg(
        has_zero_mean(series.value).alias("_idle")
    )
    return activity_df.filter("_idle").drop("_idle")


def drop_idle_series(df: DataFrame, series: Series, during: Column) -> DataFrame:
    """Remove all rows of the series that are idle over the rows matching ``during``."""
    return anti_join(df, idle_series(df.filter(during), series), series.key)


def average_profiles(df: DataFrame, series: Series, idle_during: Column) -> DataFrame:
    """Compute each series' average daily profile, from 00:00, in one pass over its valid readings.

    ``readings`` and ``means`` have one entry per time slot; empty slots hold 0 and null
    respectively. ``level`` is the unweighted mean of ``means``, and ``profile`` is ``means``
    divided by ``level``. ``idle`` is true if the readings matching ``idle_during`` average 0.
    """
    idle_check_value = when(idle_during, col(series.value))
    slot_stats_df = (
        series.on_grid(df)
        .groupBy(
            col(series.key), (F.col("step") % series.slots).cast("int").alias("slot")
        )
        .agg(
            F.count(col(series.value)).alias("readings"),
            avg(col(series.value)).alias("mean"),
            F.sum(idle_check_value).alias("net"),
            F.sum(F.abs(idle_check_value)).alias("gross"),
        )
        .filter(F.col("readings") > 0)
    )
    is_zero_level = _is_near_zero_sum(F.sum("mean"), F.sum(F.abs("mean")))
    profiles_df = slot_stats_df.groupBy(col(series.key)).agg(
        _is_near_zero_sum(F.sum("net"), F.sum("gross")).alias("idle"),
        F.count("*").cast("int").alias("filled"),
        when(is_zero_level, 0.0).otherwise(avg("mean")).alias("level"),
        _collect_by_slot("readings", series.slots).alias("readings"),
        _collect_by_slot("mean", series.slots).alias("means"),
    )
    return profiles_df.withColumns(
        {
            "readings": transform("readings", lambda count: coalesce(count, lit(0))),
            "profile": transform(
                "means", lambda mean: try_divide(mean, F.col("level"))
            ),
        }
    )


def daily_curves(df: DataFrame, series: Series) -> DataFrame:
    """Build one ``curve`` per series and ``day``, from the day's first interval through midnight.

    Each entry is the mean of the valid readings in its slot, or null, so gaps preserve alignment.
    ``filled``, ``mean`` and ``std`` (population) describe the non-null entries.
    Several slots are aggregated into one row before the shuffle, which shrinks it by that factor.
    """
    chunk_size = math.gcd(series.slots, SLOTS_PER_CHUNK)
    chunks_per_day = series.slots // chunk_size
    interval_index = F.col("step") - 1
    slot_means = (
        avg(when(F.col("place") == offset, col(series.value)))
        for offset in range(chunk_size)
    )
    chunks_df = (
        series.on_grid(df)
        .withColumns(
            {
                "stretch": integer_divide(interval_index, chunk_size),
                "place": interval_index % chunk_size,
            }
        )
        .groupBy(col(series.key), "stretch")
        .agg(
            array(*slot_means).alias("means"),
            F.count(col(series.value)).alias("readings"),
        )
        .filter(F.col("readings") > 0)
        .withColumn("slot", (F.col("stretch") % chunks_per_day).cast("int"))
    )
    day = date_add(
        lit(ORIGIN.isoformat()), integer_divide("stretch", chunks_per_day).cast("int")
    )
    null_chunk = array_repeat(lit(None).cast("double"), chunk_size)
    curve = flatten(
        transform(
            _collect_by_slot("means", chunks_per_day),
            lambda chunk: coalesce(chunk, null_chunk),
        )
    )
    curves_df = chunks_df.groupBy(col(series.key), day.alias("day")).agg(
        curve.alias("curve")
    )
    return curves_df.withColumns(
        {
            "filled": array_count("curve"),
            "mean": array_mean("curve"),
            "std": array_std("curve"),
        }
    )


def normalize_by_mean(
    df: DataFrame, by: Sequence[str], value: str, output: str
) -> DataFrame:
    """Add the value divided by its group's mean, or null if the mean is 0.

    Intended for short curves in long format.
    """
    mean = avg(col(value)).over(Window.partitionBy(*map(col, by)))
    return df.withColumn(output, try_divide(col(value), mean))


def chunk_series(df: DataFrame, series: Series, chunk_size: int) -> DataFrame:
    """Split each series into arrays of ``chunk_size`` readings, by position rather than by time."""
    readings_df = df.select(series.key, series.ts, series.value)
    numbered_df = with_position(readings_df, [series.ts], by=[series.key])
    entries = sort_array(
        collect_list(struct("position", col(series.value).alias("value")))
    )
    grouped = numbered_df.groupBy(
        series.key, integer_divide("position", chunk_size).alias("chunk")
    )
    return grouped.agg(
        F.min(series.ts).alias("first_ts"), entries["value"].alias("values")
    )


def _collect_by_slot(value: str, num_slots: int) -> Column:
    """Aggregate values into an array indexed by ``slot``, with null in the empty slots.

    Expects at most one value per slot.
    """
    entries = collect_list(struct("slot", col(value).alias("value")))
    null_entries = transform(
        array_except(lit(list(range(num_slots))), entries["slot"]),
        lambda slot: struct(slot.alias("slot"), lit(None).alias("value")),
    )
    return sort_array(concat(entries, null_entries))["value"]


def _is_near_zero_sum(signed_sum: Column, abs_sum: Column) -> Column:
    return coalesce(F.abs(signed_sum) <= CANCELLATION_TOLERANCE * abs_sum, lit(False))


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")
