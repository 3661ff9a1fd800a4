"""Circuit analysis: lap records, year-over-year pace, lap time distributions and dashboard rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    floor,
    grouping_id,
    inline,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from lapwright.functions.numbers import mean_from_sum, round_half_up, to_thousandths
from lapwright.operators.joins import lookup_join
from lapwright.operators.quantiles import exact_percentiles
from lapwright.operators.rows import all_not_null, asc_nulls_last, alias_columns
from lapwright.operators.running import min_before, with_running_columns
from lapwright.plans.totals import lap_totals, merge_totals
from lapwright.schemas import CAR_KEY, SESSION_KEY
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.timing import cars_with_roster, filter_to_races, lap_millis, timed

# The percentile sketch's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# The theta sketch keeps the 2**14 smallest hashes: distinct counts are exact below that, with about 0.8% error above.
_HLL_LG_CONFIG_K = 14


def find_lap_records(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the race laps that beat every earlier race lap at their circuit, numbered chronologically."""
    lap_ms = col("millis")
    started_at = col("started_at")
    timestamped_laps = (
        timed(laps)
        .filter(started_at.isNotNull())
        .select(*CAR_KEY, started_at, lap_millis().alias("millis"))
    )
    prior_bests = _get_prior_best_times(timestamped_laps, sessions)
    candidates = lookup_join(
        timestamped_laps, prior_bests, SESSION_KEY, "inner"
    ).filter(col("bar").isNull() | (lap_ms < col("bar")))
    order_by = asc_nulls_last(["started_at", "millis", *CAR_KEY])
    with_prior_record = with_running_columns(
        candidates.drop("bar").distinct(),
        ["circuit"],
        order_by,
        standing=min_before(lap_ms),
    )
    records = with_prior_record.filter(
        col("standing").isNull() | (lap_ms < col("standing"))
    )
    # Each record beats the previous one by at least 1 ms, which bounds the size of each window partition.
    record_number = row_number().over(
        Window.partitionBy("circuit").orderBy(lap_ms.desc())
    )
    return records.select(
        "circuit",
        record_number.cast("bigint").alias("record_number"),
        *CAR_KEY,
        started_at,
        (lap_ms / 1e3).alias("lap_time_seconds"),
        ((col("standing") - lap_ms) / 1e3).alias("improvement_sec"),
    )


def _get_prior_best_times(
    timestamped_laps: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each race's circuit and, as `bar`, the best lap time from races completed there before it started.

    Slower laps cannot be records, so filtering on this threshold leaves only a few laps to sort.
    """
    # Emit two events per race: a start event with a null lap time and an end event with the race's best lap time.
    start_event = struct(
        F.min("started_at").alias("at"), lit(None).cast("double").alias("best")
    )
    end_event = struct(F.max("started_at").alias("at"), F.min("millis").alias("best"))
    events = timestamped_laps.groupBy(*SESSION_KEY).agg(
        inline(array(start_event, end_event))
    )
    race_events = filter_to_races(events, sessions, "circuit").filter(
        all_not_null(["circuit"])
    )
    order_by = ["at", asc_nulls_first("best"), *SESSION_KEY]
    prior_bests = with_running_columns(
        race_events, ["circuit"], order_by, bar=min_before(col("best"))
    )
    return prior_bests.filter(col("best").isNull()).select(
        *SESSION_KEY, "circuit", "bar"
    )


def compute_pace_by_season(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the median race lap time per circuit and season, and its change between consecutive seasons."""
    group_keys = ["circuit", "year"]

    def join_race_attributes(df: DataFrame) -> DataFrame:
        return filter_to_races(df, sessions, *group_keys).filter(
            all_not_null(group_keys)
        )

    medians = exact_percentiles(
        join_race_attributes(timed(laps)),
        group_keys,
        to_thousandths(col("lap_time_seconds")),
        median=0.5,
    )
    race_counts = (
        join_race_attributes(timed(laps).select(*SESSION_KEY).distinct())
        .groupBy(*group_keys)
        .agg(count("*").alias("races"))
    )
    median = col("median_lap_sec")
    year_window = Window.partitionBy("circuit").orderBy("year")
    previous_median = when(
        lag("year").over(year_window) == col("year") - 1, lag(median).over(year_window)
    )
    return (
        race_counts.join(medians, group_keys)
        .withColumn("median_lap_sec", round_half_up(col("median") / 1e3, 4))
        .withColumn("change", median - previous_median)
        .withColumn("change_sec", round_half_up(col("change"), 4))
        .select(
            *group_keys, "races", col("counted").alias("laps"), median, "change_sec"
        )
    )


def build_pace_cube(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Build a cube of race pace over season, circuit and team.

    `rolled_up` is the grouping ID, a bitmask of the aggregated dimensions: 4 for season, 2 for circuit, 1 for team.
    Laps are pre-aggregated to one row per race and team before the cube expands each row eightfold.
    """
    car_totals = cars_with_roster(
        lap_totals(timed(laps), CAR_KEY), drivers, "team_name"
    )
    team_totals = filter_to_races(
        merge_totals(car_totals, [*SESSION_KEY, "team_name"]),
        sessions,
        "year",
        "circuit",
    )
    dimensions = ["year", "circuit", "team_name"]
    measures = {
        "laps": F.sum("laps"),
        "races": count_distinct(*SESSION_KEY),
        "avg_lap_sec": mean_from_sum(F.sum("time_sum"), F.sum("laps")),
        "best_lap_sec": F.min("best_time"),
    }
    cube = team_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *alias_columns(measures)
    )
    return cube.select("rolled_up", *dimensions, *measures)


def compute_lap_time_distribution(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute a histogram of race lap times per circuit, with one-second bins and each bin's cumulative share."""
    session_bins = (
        timed(laps)
        .groupBy(*SESSION_KEY, floor(lap_millis() / 1e3).alias("bin_sec"))
        .count()
    )
    circuit_bins = (
        filter_to_races(session_bins, sessions, "circuit")
        .groupBy("circuit", "bin_sec")
        .agg(F.sum("count").alias("laps"))
    )
    circuit_window = Window.partitionBy("circuit")
    cumulative_share = F.sum("laps").over(circuit_window.orderBy("bin_sec")) / F.sum(
        "laps"
    ).over(circuit_window)
    return circuit_bins.withColumn("cumulative_share", cumulative_share)


def estimate_percentiles(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate race lap time percentiles per circuit and season. Each is an observed value, not interpolated."""
    percentiles = {"p05_sec": 0.05, "p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
    estimates = percentile_approx(
        "lap_time_seconds", list(percentiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_to_races(timed(laps), sessions, "circuit", "year")
        .groupBy("circuit", "year")
        .agg(
            count("*").alias("laps"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def estimate_distinct_drivers(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate the number of distinct driver names per season and circuit, per season, and overall.

    Totals are unions of the finest-grained sketches, so a driver is counted once in each. A theta sketch
    depends only on the set of names, so row order and duplicates do not affect it.
    """
    entries = filter_to_races(
        drivers.filter(col("full_name").isNotNull()), sessions, "year", "circuit"
    )
    sketches = entries.groupBy("year", "circuit").agg(
        count("*").alias("rows"),
        theta_sketch_agg(xxhash64("full_name"), _HLL_LG_CONFIG_K).alias("names"),
    )
    return (
        sketches.rollup("year", "circuit")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("roster_rows"),
            theta_sketch_estimate(theta_union_agg("names", _HLL_LG_CONFIG_K)).alias(
                "drivers_estimate"
            ),
        )
        .select("rolled_up", "year", "circuit", "roster_rows", "drivers_estimate")
    )


def circuit_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every race lap that set a new lap record at its circuit."""
    data = DataFolder(spark, data_dir)
    return find_lap_records(data.laps, data.sessions)


def circuit_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in race pace at each circuit."""
    data = DataFolder(spark, data_dir)
    return compute_pace_by_season(data.laps, data.sessions)


def pace_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of race pace by season, circuit and team, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return Namespace.scratch(spark).store(
        "pace_cube", build_pace_cube(data.laps, data.sessions, data.drivers)
    )


def lap_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of race lap times at each circuit."""
    data = DataFolder(spark, data_dir)
    return compute_lap_time_distribution(data.laps, data.sessions)


def approx_lap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of race lap time for each circuit and season."""
    data = DataFolder(spark, data_dir)
    return estimate_percentiles(data.laps, data.sessions)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of drivers who raced, by season and circuit, with totals."""
    data = DataFolder(spark, data_dir)
    return estimate_distinct_drivers(data.drivers, data.sessions)
