"""Lap and stint analysis: representative laps, anomaly detection and pace trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    percentile,
    regr_slope,
    row_number,
    shiftright,
    struct,
    when,
)

from lapwright.functions.numbers import round_half_up
from lapwright.operators.joins import lookup_join
from lapwright.operators.quantiles import exact_percentiles, value_counts
from lapwright.operators.rows import all_not_null
from lapwright.operators.running import (
    sum_before,
    with_lookback_columns,
    with_running_columns_by_bucket,
)
from lapwright.schemas import CAR_KEY, SESSION_LAP_KEY, LAP_KEY, SESSION_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.timing import (
    SECTORS,
    get_latest_laps,
    filter_to_races,
    lap_millis,
    lap_time,
    previous_lap_value,
    pit_stop_lap_keys,
    timed,
    with_roster,
)


def find_anomalous_laps(
    laps: DataFrame, min_cars: int = 5, max_deviations: float = 6
) -> DataFrame:
    """Return laps more than `max_deviations` median absolute deviations (MAD) from the field's median on that lap.

    Comparing within a lap number avoids flagging laps on which the whole field slows down.
    """
    timed_laps = timed(get_latest_laps(laps)).select(
        *LAP_KEY, lap_millis().alias("millis")
    )
    value, frequency = col("value"), col("copies")
    field_stats = (
        value_counts(timed_laps, SESSION_LAP_KEY, col("millis"))
        .withColumn(
            "median",
            percentile(value, 0.5, frequency).over(
                Window.partitionBy(*SESSION_LAP_KEY)
            ),
        )
        .groupBy(*SESSION_LAP_KEY, "median")
        .agg(
            F.sum(frequency).alias("cars"),
            percentile(F.abs(value - col("median")), 0.5, frequency).alias("mad"),
        )
        .filter((col("cars") >= min_cars) & (col("mad") > 0))
    )
    deviation = col("millis") - col("median")
    return (
        lookup_join(timed_laps, field_stats, SESSION_LAP_KEY, "inner")
        .filter(F.abs(deviation) > max_deviations * col("mad"))
        .select(
            *LAP_KEY,
            (col("millis") / 1e3).alias("lap_time_seconds"),
            (col("median") / 1e3).alias("field_median"),
            (col("mad") / 1e3).alias("field_mad"),
            (deviation / col("mad")).alias("score"),
        )
    )


def filter_racing_laps(
    laps: DataFrame, sessions: DataFrame, pit_stops: DataFrame, max_percent: int = 107
) -> DataFrame:
    """Keep race laps no slower than `max_percent` of the race median, excluding first laps, in-laps and out-laps."""
    timed_laps = materialize(
        timed(get_latest_laps(laps)).select(
            *LAP_KEY, "is_pit_out_lap", lap_millis().alias("millis")
        )
    )
    medians = filter_to_races(
        exact_percentiles(timed_laps, SESSION_KEY, col("millis"), median=0.5), sessions
    )
    flying_laps = timed_laps.filter(
        (col("lap_number") > 1) & ~col("is_pit_out_lap").eqNullSafe(True)
    )
    non_pit_laps = flying_laps.join(pit_stop_lap_keys(pit_stops), LAP_KEY, "left_anti")
    return (
        lookup_join(non_pit_laps, medians, SESSION_KEY, "inner")
        .filter(col("millis") * 100 <= col("median") * max_percent)
        .select(
            *LAP_KEY,
            (col("millis") / 1e3).alias("lap_time_seconds"),
            (col("median") / 1e3).alias("session_median"),
        )
    )


def rank_fastest_cars(laps: DataFrame, drivers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cars by best lap time in each session, with their gap to the fastest."""
    lap_number = col("lap_number")
    best_lap = F.min(
        struct(
            lap_millis().alias("millis"),
            lap_number.isNull().alias("unnumbered"),
            lap_number,
        )
    )
    car_bests = (
        timed(laps)
        .filter(all_not_null(CAR_KEY))
        .groupBy(*CAR_KEY)
        .agg(best_lap.alias("best"))
        .select(*CAR_KEY, "best.*")
    )
    # Filter on the row number immediately so that each partition shuffles only its local top N rows.
    rank_window = Window.partitionBy(*SESSION_KEY).orderBy("millis", "driver_number")
    top_cars = car_bests.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= top_n
    )
    with_gaps = top_cars.withColumn(
        "gap_sec", (col("millis") - first("millis").over(rank_window)) / 1e3
    )
    return with_roster(with_gaps, drivers, "driver_name").select(
        *SESSION_KEY,
        "position",
        "driver_number",
        "driver_name",
        lap_number,
        (col("millis") / 1e3).alias("best_lap_sec"),
        "gap_sec",
    )


def compute_theoretical_best_laps(laps: DataFrame) -> DataFrame:
    """Compare each car's best lap with its theoretical best, the sum of its best time in each of the three sectors."""
    sector_cols = [f"best_sector_{number}" for number in (1, 2, 3)]
    sector_aggs = [
        F.min(when(col(sector) > 0, col(sector))).alias(name)
        for sector, name in zip(SECTORS, sector_cols)
    ]
    car_bests = (
        timed(laps)
        .filter(all_not_null(CAR_KEY))
        .groupBy(*CAR_KEY)
        .agg(F.min("lap_time_seconds").alias("best"), *sector_aggs)
    )
    sector_1, sector_2, sector_3 = map(col, sector_cols)
    ideal_time = sector_1 + sector_2 + sector_3
    times = {
        "best_lap_sec": col("best"),
        **{name: col(name) for name in sector_cols},
        "ideal_lap_sec": ideal_time,
        "unused_sec": col("best") - ideal_time,
    }
    return car_bests.select(
        *CAR_KEY, *(round_half_up(time, 3).alias(name) for name, time in times.items())
    )


def compute_rolling_pace(laps: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each lap's rolling average over the last `window_size` lap numbers and its delta to the previous lap."""
    lap_sec = col("lap_time_seconds")

    def build_rolling_columns(lap_window: WindowSpec) -> dict[str, Column]:
        rolling_window = lap_window.rangeBetween(1 - window_size, 0)
        return {
            "window_laps": count("*").over(rolling_window),
            "rolling_avg_sec": avg(lap_sec).over(rolling_window),
            "change_sec": lap_sec - previous_lap_value(lap_sec, lap_window),
        }

    rolling_stats = with_lookback_columns(
        timed(get_latest_laps(laps)).select(*LAP_KEY, lap_sec),
        CAR_KEY,
        "lap_number",
        window_size,
        build_rolling_columns,
    )
    return rolling_stats.withColumn("change_sec", round_half_up(col("change_sec"), 3))


def compute_stints(laps: DataFrame, min_laps_for_slope: int = 3) -> DataFrame:
    """Split each car's laps into stints at pit exits, and compute each stint's pace and degradation per lap.

    An out-lap starts a new stint but is excluded from its pace metrics.
    """
    is_out_lap = col("is_pit_out_lap").eqNullSafe(True)
    latest_laps = get_latest_laps(laps).select(
        *LAP_KEY,
        when(~is_out_lap & (lap_time() > 0), lap_time()).alias("time"),
        is_out_lap.cast("int").alias("exits"),
    )
    lap_bucket = shiftright("lap_number", 10)
    with_exit_counts = with_running_columns_by_bucket(
        latest_laps,
        CAR_KEY,
        lap_bucket,
        ["lap_number"],
        earlier_exits=sum_before(col("exits")),
    )
    with_stint_id = with_exit_counts.withColumn(
        "stint", 1 + col("earlier_exits") + col("exits")
    )
    return with_stint_id.groupBy(*CAR_KEY, "stint").agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        count("*").alias("laps"),
        count("time").alias("timed_laps"),
        avg("time").alias("avg_lap_sec"),
        when(
            count("time") >= min_laps_for_slope, regr_slope("time", "lap_number")
        ).alias("slope_sec_per_lap"),
    )


def lap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps whose time is an outlier relative to the field on the same lap."""
    return find_anomalous_laps(DataFolder(spark, data_dir).laps)


def representative_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race laps run at racing speed, excluding start, pit, safety-car and red-flag laps."""
    data = DataFolder(spark, data_dir)
    return filter_racing_laps(data.laps, data.sessions, data.pit_stops)


def session_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cars with the fastest laps in each session."""
    data = DataFolder(spark, data_dir)
    return rank_fastest_cars(data.laps, data.drivers)


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's best sector times per session, and the gap between its best and theoretical best laps."""
    return compute_theoretical_best_laps(DataFolder(spark, data_dir).laps)


def rolling_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's five-lap rolling average lap time, for race traces."""
    return compute_rolling_pace(DataFolder(spark, data_dir).laps)


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's stints between pit stops, with average pace and degradation per lap."""
    return compute_stints(DataFolder(spark, data_dir).laps)
