"""Lap feed audits: cleaning outcomes, missing records and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from lapwright.functions.numbers import round_half_up
from lapwright.functions.times import seconds_between, time_bucket, utc_day
from lapwright.operators.rows import all_not_null
from lapwright.operators.running import (
    max_before,
    with_running_columns,
    with_running_columns_by_bucket,
)
from lapwright.schemas import CAR_KEY, SESSION_KEY
from lapwright.sources.folder import DataFolder
from lapwright.timing import lap_time, sector_sum


def count_cleaning_outcomes(laps: DataFrame) -> DataFrame:
    """Count the laps per session that cleaning keeps, repairs from sector times, or drops, by reason."""
    reported_duration = col("lap_duration")
    has_sector_mismatch = round_half_up(reported_duration, 3) != round_half_up(
        sector_sum(), 3
    )
    return laps.groupBy(*SESSION_KEY).agg(
        count("*").alias("laps_seen"),
        count_if(reported_duration > 0).alias("kept_as_is"),
        count_if(reported_duration.isNull() & (sector_sum() > 0)).alias("repaired"),
        count_if(lap_time().isNull()).alias("no_time"),
        count_if(lap_time() <= 0).alias("not_positive"),
        count_if((reported_duration > 0) & has_sector_mismatch).alias(
            "sector_mismatches"
        ),
    )


def missing_laps(laps: DataFrame) -> DataFrame:
    """Return the ranges of missing lap numbers between lap 1 and each car's highest lap.

    Each block of 64 lap numbers per car is shuffled as a single bitmask. Gaps are found by comparing
    adjacent observed numbers, so a very large outlier lap number does not inflate the work.
    """
    lap_number = col("lap_number")
    bitmasks = (
        laps.filter(all_not_null(CAR_KEY) & (lap_number >= 1))
        .groupBy(*CAR_KEY, (lap_number - lap_number % 64).alias("base"))
        .agg(expr("bit_or(shiftleft(1L, int(lap_number % 64)))").alias("mask"))
    )
    observed_laps = expr(
        "transform(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1), bit -> base + bit)"
    )
    blocks = bitmasks.withColumn("highest", array_max(observed_laps))
    previous_lap = coalesce(get("seen", col("place") - 1), "highest_before", lit(0))
    return (
        with_running_columns(
            blocks, CAR_KEY, ["base"], highest_before=max_before(col("highest"))
        )
        .withColumn("seen", observed_laps)
        .select("*", posexplode("seen").alias("place", "lap_number"))
        .filter(lap_number - 1 > previous_lap)
        .select(
            *CAR_KEY,
            (previous_lap + 1).alias("first_missing"),
            (lap_number - 1).alias("last_missing"),
            (lap_number - previous_lap - 1).alias("missing_laps"),
        )
    )


def find_unmatched_stops(pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Find pit stops with no following out-lap (`no_out_lap`) and out-laps with no preceding stop (`no_stop`)."""
    lap_number = col("lap_number")
    stops = pit_stops.select(
        *CAR_KEY, lap_number.alias("stop_lap"), lit(True).alias("is_stop")
    )
    out_laps = laps.filter("is_pit_out_lap").select(
        *CAR_KEY, (lap_number - 1).alias("stop_lap"), lit(False).alias("is_stop")
    )
    stop_key = [*CAR_KEY, "stop_lap"]
    return (
        stops.unionByName(out_laps)
        .filter(all_not_null(stop_key))
        .groupBy(*stop_key)
        .agg(
            when(bool_and("is_stop"), "no_out_lap")
            .when(~bool_or("is_stop"), "no_stop")
            .alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def arrival_delays(laps: DataFrame, late_after_seconds: float = 600) -> DataFrame:
    """Count lap rows that arrived late or out of order (after a later lap of the same car), by day received."""
    started_at = col("started_at")
    received_at = col("received_at")
    arrivals = laps.groupBy(*CAR_KEY, received_at, started_at).agg(
        count("*").alias("rows")
    )
    # Ties on arrival time are sorted by start time, so rows received together are never out of order with each other.
    hour_bucket = time_bucket(received_at, 3600)
    with_latest_start = with_running_columns_by_bucket(
        arrivals,
        CAR_KEY,
        hour_bucket,
        [received_at, started_at],
        latest_start=max_before(started_at),
    )
    delay_seconds = seconds_between(started_at, received_at)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    daily_stats = with_latest_start.groupBy(
        utc_day(received_at).alias("received_day")
    ).agg(
        F.sum("rows").alias("lap_rows"),
        count_rows_where(delay_seconds > late_after_seconds).alias("late_rows"),
        F.max(delay_seconds).alias("max_delay_sec"),
        count_rows_where(
            all_not_null(CAR_KEY) & (col("latest_start") > started_at)
        ).alias("out_of_order_rows"),
    )
    return daily_stats.withColumn("received_day", col("received_day").cast("string"))


def lap_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many laps are kept, repaired and dropped by cleaning in each session."""
    return count_cleaning_outcomes(DataFolder(spark, data_dir).laps)


def lap_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of missing lap numbers for each car."""
    return missing_laps(DataFolder(spark, data_dir).laps)


def pit_lap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pit stops found in only one of the pit and lap feeds, to explain why their counts differ."""
    folder = DataFolder(spark, data_dir)
    return find_unmatched_stops(folder.pit_stops, folder.laps)


def lap_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily statistics on late and out-of-order lap rows."""
    return arrival_delays(DataFolder(spark, data_dir).laps)
