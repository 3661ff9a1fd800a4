"""Gold layer: race statistics per driver, circuit and team.

All three tables roll up from the same per-car totals, so the laps are read once. String keys are grouped
without normalization, and rows with no lookup match form groups with null attributes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lapwright.functions.numbers import (
    exact_mean,
    exact_square_sum,
    exact_sum,
    mean_from_sum,
    round_half_up,
    stddev_from_sums,
)
from lapwright.operators.joins import lookup_join, weighted_lookup_join
from lapwright.operators.rows import alias_columns, create_literal_df
from lapwright.plans.inputs import RawInputs
from lapwright.plans.silver import (
    clean_laps,
    clean_sessions,
    refresh_silver,
    select_session_attributes,
)
from lapwright.plans.totals import (
    SUM_COLUMNS,
    lap_totals,
    mean_sector,
    mean_time,
    merge_totals,
    time_stddev,
)
from lapwright.schemas import BIGINT, CAR_KEY, SESSION_KEY, STRING, columns
from lapwright.session import materialize, run_concurrently, work_scope
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.timing import (
    SECTORS,
    cars_with_roster,
    is_race,
    is_raining,
    timed,
    with_roster,
)

DRIVER_COLUMNS = ["driver_name", "driver_code", "team_name"]
DRIVER_SEASON_KEY = [*DRIVER_COLUMNS, "year"]
TEAM_SEASON_KEY = ["team_name", "year"]
RACE_COLUMNS = ["circuit", "meeting_name", "country_name", "year"]

ROW_COUNTS_SCHEMA = columns(table_name=STRING, row_count=BIGINT)

# Maps each weather column to the output column for its session mean.
_WEATHER_MEANS = {
    "air_temperature": "avg_air_temp",
    "track_temperature": "avg_track_temp",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wind_speed",
}


def _round_seconds(value: Column, name: str) -> Column:
    return round_half_up(value, 3).alias(name)


def aggregate_silver_laps(silver_laps: DataFrame) -> DataFrame:
    """Aggregate lap totals per car and race, keeping the driver and race attributes."""
    return lap_totals(
        silver_laps.filter(is_race()), [*CAR_KEY, *DRIVER_COLUMNS, *RACE_COLUMNS]
    )


def with_race_attributes(
    car_totals: DataFrame, silver_sessions: DataFrame
) -> DataFrame:
    """Filter raw lap totals to race sessions and add the race attributes. Laps are aggregated before the join."""
    race_attributes = (
        select_session_attributes(silver_sessions)
        .filter(is_race())
        .select(*SESSION_KEY, *RACE_COLUMNS)
    )
    return weighted_lookup_join(
        car_totals, race_attributes, SESSION_KEY, "inner", SUM_COLUMNS
    )


def driver_stats(totals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute pace and consistency per driver and season. A driver who changes team gets one row per team."""
    season_totals = merge_totals(
        totals,
        DRIVER_SEASON_KEY,
        count_distinct("session_key").alias("races"),
        *alias_columns(extra_aggs),
    )
    return season_totals.select(
        *DRIVER_SEASON_KEY,
        "races",
        col("numbered_laps").alias("total_laps"),
        _round_seconds(mean_time(), "avg_lap_time_sec"),
        _round_seconds(col("best_time"), "best_lap_time_sec"),
        _round_seconds(time_stddev(), "lap_time_stddev"),
        *(
            _round_seconds(mean_sector(sector), f"avg_sector_{number}")
            for number, sector in enumerate(SECTORS, 1)
        ),
        col("pit_laps").alias("total_pit_laps"),
        *extra_aggs,
    )


def weather_summary(weather: DataFrame) -> DataFrame:
    """Compute mean weather conditions per session. `had_rain` is 1 if any reading reports rain."""
    mean_cols = [
        round_half_up(exact_mean(col(source_col)), 1).alias(name)
        for source_col, name in _WEATHER_MEANS.items()
    ]
    return weather.groupBy(*SESSION_KEY).agg(
        *mean_cols, F.max(is_raining().cast("int")).alias("had_rain")
    )


def circuit_stats(totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute pace, driver count and weather per race. A sprint and its grand prix have identical race attributes."""
    race_pace = merge_totals(
        totals,
        [*SESSION_KEY, *RACE_COLUMNS],
        count_distinct("driver_number").alias("cars"),
    ).select(
        *SESSION_KEY,
        *RACE_COLUMNS,
        _round_seconds(mean_time(), "avg_lap_time_sec"),
        _round_seconds(col("best_time"), "fastest_lap_sec"),
        _round_seconds(time_stddev(), "lap_time_spread"),
        col("cars").alias("drivers_count"),
        col("laps").alias("total_laps"),
    )
    return race_pace.join(weather_summary(weather), SESSION_KEY, "left").drop(
        *SESSION_KEY
    )


def enrich_pit_stops(
    pit_stops: DataFrame, drivers: DataFrame, silver_sessions: DataFrame
) -> DataFrame:
    """Add the team and season to every pit stop, regardless of session type or duration."""
    return lookup_join(
        with_roster(pit_stops, drivers, "team_name"),
        silver_sessions.select(*SESSION_KEY, "year"),
        SESSION_KEY,
    )


def pit_stats(
    pit_stops: DataFrame, drivers: DataFrame, silver_sessions: DataFrame
) -> DataFrame:
    """Compute pit stop count, duration and consistency per team and season. The count includes null-duration stops."""
    duration = col("pit_duration")
    additive_aggs = {
        "stops": count("*"),
        "timed": count(duration),
        "total": exact_sum(duration),
        "squares": exact_square_sum(duration),
    }
    car_totals = pit_stops.groupBy(*CAR_KEY).agg(
        F.min(duration).alias("best"), *alias_columns(additive_aggs)
    )
    session_years = silver_sessions.select(*SESSION_KEY, "year")
    return (
        weighted_lookup_join(
            cars_with_roster(car_totals, drivers, "team_name"),
            session_years,
            SESSION_KEY,
            "left",
            additive_aggs,
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum("stops").alias("total_pit_stops"),
            _round_seconds(
                mean_from_sum(F.sum("total"), F.sum("timed")), "avg_pit_duration_sec"
            ),
            _round_seconds(F.min("best"), "fastest_pit_stop_sec"),
            _round_seconds(
                stddev_from_sums(F.sum("total"), F.sum("squares"), F.sum("timed")),
                "pit_stop_consistency",
            ),
            count_distinct("driver_number").alias("drivers_fielded"),
        )
    )


def team_pace(totals: DataFrame) -> DataFrame:
    """Compute race lap count, mean lap time and consistency per team and season."""
    return merge_totals(totals, TEAM_SEASON_KEY).select(
        *TEAM_SEASON_KEY,
        col("laps").alias("team_total_laps"),
        _round_seconds(mean_time(), "team_avg_lap_time"),
        _round_seconds(time_stddev(), "team_lap_consistency"),
    )


def constructor_performance(totals: DataFrame, stops: DataFrame) -> DataFrame:
    """Join each team's `pit_stats` with its race pace. Teams without pit stops are excluded."""
    return stops.join(team_pace(totals), TEAM_SEASON_KEY, "left")


@work_scope()
def refresh_gold(namespace: Namespace, raw: RawInputs | None = None) -> dict[str, int]:
    """Rebuild the three gold tables from the stored silver tables and return their row counts.

    Pit stops, rosters and weather come from the namespace's bronze tables unless `raw` is given.
    The first entry is `race_laps`, the number of input laps.
    """
    raw = raw or RawInputs.from_bronze(namespace)
    totals = materialize(aggregate_silver_laps(namespace.table("silver_laps")))
    pit_stop_stats = pit_stats(
        raw.pit_stops, raw.drivers, namespace.table("silver_sessions")
    )
    race_lap_count, *write_results = run_concurrently(
        namespace.spark,
        [
            lambda: totals.agg(F.sum("laps")).first()[0] or 0,
            partial(namespace.replace, "gold_driver_stats", driver_stats(totals)),
            partial(
                namespace.replace,
                "gold_circuit_stats",
                circuit_stats(totals, raw.weather),
            ),
            partial(
                namespace.replace,
                "gold_constructor_performance",
                constructor_performance(totals, pit_stop_stats),
            ),
        ],
    )
    return {
        "race_laps": race_lap_count,
        **{result.table: result.rows for result in write_results},
    }


def _race_totals(folder: DataFolder, *roster_cols: str) -> DataFrame:
    car_totals = lap_totals(timed(folder.laps), CAR_KEY)
    enriched_totals = (
        cars_with_roster(car_totals, folder.drivers, *roster_cols)
        if roster_cols
        else car_totals
    )
    return with_race_attributes(
        enriched_totals, clean_sessions(folder.sessions, folder.meetings)
    )


def _pit_stats(folder: DataFolder) -> DataFrame:
    return pit_stats(
        folder.pit_stops,
        folder.drivers,
        clean_sessions(folder.sessions, folder.meetings),
    )


def build_driver_stats(folder: DataFolder) -> DataFrame:
    """Compute driver statistics from a data folder without storing them."""
    return driver_stats(_race_totals(folder, *DRIVER_COLUMNS))


def build_circuit_stats(folder: DataFolder) -> DataFrame:
    """Compute circuit statistics from a data folder without storing them."""
    return circuit_stats(_race_totals(folder), folder.weather)


def build_constructor_performance(folder: DataFolder) -> DataFrame:
    """Compute team statistics from a data folder without storing them."""
    return constructor_performance(
        _race_totals(folder, "team_name"), _pit_stats(folder)
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and then gold in a new namespace, and return the gold row counts."""
    namespace = Namespace.scratch(spark)
    raw = RawInputs.from_folder(DataFolder(spark, data_dir))
    refresh_silver(namespace, raw)
    return create_literal_df(
        spark, refresh_gold(namespace, raw).items(), ROW_COUNTS_SCHEMA
    )


def gold_driver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store race pace, sector means and consistency per driver, team and season."""
    return Namespace.scratch(spark).store(
        "gold_driver_stats", build_driver_stats(DataFolder(spark, data_dir))
    )


def gold_circuit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pace, driver count and weather per race session."""
    return Namespace.scratch(spark).store(
        "gold_circuit_stats", build_circuit_stats(DataFolder(spark, data_dir))
    )


def gold_constructor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pit stop statistics and race pace per team and season."""
    team_stats = build_constructor_performance(DataFolder(spark, data_dir))
    return Namespace.scratch(spark).store("gold_constructor_performance", team_stats)


def race_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver laps from race sessions, which are the input to the gold tables."""
    folder = DataFolder(spark, data_dir)
    return clean_laps(
        folder.laps, folder.drivers, folder.sessions, folder.meetings
    ).filter(is_race())


def session_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather conditions and a rain flag per session."""
    return weather_summary(DataFolder(spark, data_dir).weather)


def pit_stops_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pit stop with its team and season."""
    folder = DataFolder(spark, data_dir)
    return enrich_pit_stops(
        folder.pit_stops,
        folder.drivers,
        clean_sessions(folder.sessions, folder.meetings),
    )


def team_pit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pit stop count, duration and consistency per team and season."""
    return _pit_stats(DataFolder(spark, data_dir))


def team_lap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race pace per team and season, including teams without pit stops."""
    folder = DataFolder(spark, data_dir)
    return team_pace(_race_totals(folder, "team_name"))
