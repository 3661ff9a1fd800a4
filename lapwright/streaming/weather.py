"""Sliding-window aggregates and outage detection for the live weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, window
from pyspark.sql.streaming import StreamingQuery

from lapwright.functions.numbers import mean_from_sum, to_thousandths
from lapwright.functions.times import seconds_between, time_bucket
from lapwright.operators.rows import all_not_null, union_all
from lapwright.schemas import SESSION_KEY
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.sources.updates import MergeTable
from lapwright.streaming.runner import empty_batch, start
from lapwright.timing import is_raining


def start_weather_windows(
    namespace: Namespace,
    weather: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains sliding-window weather aggregates per session in `live_weather_windows`."""
    # Expand each reading into one partial aggregate per window that contains it.
    partial_aggs = weather.filter(all_not_null([*SESSION_KEY, "measured_at"])).select(
        *SESSION_KEY,
        window("measured_at", length, slide)["start"].alias("window_start"),
        lit(1).alias("readings"),
        col("wind_speed").alias("max_wind_speed"),
        is_raining().cast("int").alias("had_rain"),
        to_thousandths(col("track_temperature")).alias("track_temp_sum"),
        col("track_temperature").isNotNull().cast("int").alias("track_temp_count"),
    )
    schema = _merge_windows(empty_batch(partial_aggs)).schema
    windows_table = MergeTable(namespace, "live_weather_windows", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows_table.merge(
            windows_table.parts_of(batch_df),
            lambda existing_df: _merge_windows(union_all([existing_df, batch_df])),
            batch_id,
        )

    return start(namespace, "live_weather_windows", partial_aggs, process_batch, every)


def _merge_windows(partial_aggs: DataFrame) -> DataFrame:
    temp_sum = F.sum("track_temp_sum")
    temp_count = F.sum("track_temp_count")
    return partial_aggs.groupBy(*SESSION_KEY, "window_start").agg(
        F.sum("readings").alias("readings"),
        mean_from_sum(temp_sum, temp_count).alias("avg_track_temp"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.max("had_rain").alias("had_rain"),
        temp_sum.alias("track_temp_sum"),
        temp_count.alias("track_temp_count"),
    )


def start_weather_outages(
    namespace: Namespace,
    weather: DataFrame,
    max_silence_seconds: int = 300,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks each session's feed outages in `live_weather_outages`.

    Each row holds an interval in which the feed was active, from `heard_from` to `silent_from`, and
    the outage after it; `resumed_at` is null for a session's last interval. The intervals are the only
    state needed, since a late reading can only extend one, merge two or add a new one between them.
    """
    measured_at = col("measured_at")
    intervals = weather.filter(all_not_null([*SESSION_KEY, "measured_at"])).select(
        *SESSION_KEY, measured_at.alias("heard_from"), measured_at.alias("silent_from")
    )
    schema = _merge_intervals(empty_batch(intervals), max_silence_seconds).schema
    outages_table = MergeTable(namespace, "live_weather_outages", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outages_table.merge(
            outages_table.parts_of(batch_df),
            lambda existing_df: _merge_intervals(
                union_all([existing_df, batch_df]), max_silence_seconds
            ),
            batch_id,
        )

    return start(namespace, "live_weather_outages", intervals, process_batch, every)


def _merge_intervals(intervals: DataFrame, max_silence_seconds: int) -> DataFrame:
    """Merge intervals at most `max_silence_seconds` apart and compute the duration of the remaining gaps."""
    start_time = col("heard_from")
    end_time = col("silent_from")
    bounds = [
        F.min(start_time).alias("heard_from"),
        F.max(end_time).alias("silent_from"),
    ]
    # Intervals that start in the same time bucket cannot have an outage between them. Pre-aggregating
    # them limits the window to one row per bucket in the session, however dense the readings are.
    bucketed_intervals = intervals.groupBy(
        *SESSION_KEY, time_bucket(start_time, max_silence_seconds)
    ).agg(*bounds)
    window_spec = Window.partitionBy(*SESSION_KEY).orderBy(start_time)
    max_previous_end = F.max(end_time).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_intervals.withColumn(
            "resumes",
            seconds_between(max_previous_end, start_time) > max_silence_seconds,
        )
        .withColumn("stretch", count_if("resumes").over(window_spec))
        .groupBy(*SESSION_KEY, "stretch")
        .agg(*bounds)
        .select(
            *SESSION_KEY,
            start_time,
            end_time,
            lead(start_time).over(window_spec).alias("resumed_at"),
        )
        .withColumn("silence_sec", seconds_between(end_time, col("resumed_at")))
    )


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw weather and return each session's track conditions over ten-minute sliding windows."""
    namespace = Namespace.scratch(spark)
    start_weather_windows(
        namespace, DataFolder(spark, data_dir).stream("raw_weather")
    ).awaitTermination()
    return namespace.table("live_weather_windows").drop(
        "track_temp_sum", "track_temp_count", "part"
    )


def stream_weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw weather and return the feed outages longer than five minutes."""
    namespace = Namespace.scratch(spark)
    start_weather_outages(
        namespace, DataFolder(spark, data_dir).stream("raw_weather")
    ).awaitTermination()
    return (
        namespace.table("live_weather_outages")
        .filter(all_not_null(["resumed_at"]))
        .drop("heard_from", "part")
    )
