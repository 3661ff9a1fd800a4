"""Summary reports and previews for spot-checking a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, lit, row_number

from lapwright.operators.rows import first_per_key, asc_nulls_last, union_all
from lapwright.operators.running import position, with_running_columns
from lapwright.plans.gold import (
    DRIVER_COLUMNS,
    build_circuit_stats,
    build_constructor_performance,
    build_driver_stats,
)
from lapwright.plans.silver import clean_laps, clean_sessions
from lapwright.schemas import RAW_LAPS, SESSION_KEY, TIMING_TABLES
from lapwright.sources.folder import DataFolder
from lapwright.timing import SECTORS, is_race, timed

REPORT_SEASON = 2024

_SESSION_PREVIEW = [
    "session_key",
    "session_type",
    "meeting_name",
    "circuit_short_name",
    "country_name",
    "year",
    "date_start",
]
_LAP_PREVIEW = [
    "meeting_name",
    "circuit",
    "driver_name",
    "team_name",
    "lap_number",
    *SECTORS,
    "lap_time_seconds",
    "is_pit_lap",
]


def first_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the first `count` rows ordered by all columns, using a per-partition top-N instead of a full sort."""
    return df.orderBy(*asc_nulls_last(df.columns)).limit(count)


def top_drivers(driver_stats: DataFrame, season: int, count: int = 10) -> DataFrame:
    """Return a season's `gold_driver_stats` rows with the lowest mean lap times, ranked from 1."""
    sort_order = asc_nulls_last(["avg_lap_time_sec", *DRIVER_COLUMNS])
    fastest_drivers = (
        driver_stats.filter(col("year") == season).orderBy(*sort_order).limit(count)
    )
    return fastest_drivers.select(
        row_number()
        .over(Window.partitionBy("year").orderBy(*sort_order))
        .alias("position"),
        "*",
    )


def some_circuits(circuit_stats: DataFrame, season: int, count: int = 10) -> DataFrame:
    """Return the first `count` rows of `gold_circuit_stats` for a season."""
    return first_rows(circuit_stats.filter(col("year") == season), count)


def teams_by_stop_time(constructors: DataFrame, season: int) -> DataFrame:
    """Rank a season's `gold_constructor_performance` rows by mean pit stop duration."""
    sort_order = [
        asc_nulls_first("avg_pit_duration_sec"),
        F.asc_nulls_last("team_name"),
    ]
    ranked_teams = with_running_columns(
        constructors.filter(col("year") == season),
        ["year"],
        sort_order,
        position=position(),
    )
    return ranked_teams.select("position", *constructors.columns).orderBy("position")


def count_session_types(sessions: DataFrame) -> DataFrame:
    """Count sessions by raw `session_type` value, most frequent first."""
    sort_order = [desc("count"), F.asc_nulls_last("session_type")]
    return with_running_columns(
        sessions.groupBy("session_type").count(), [], sort_order, position=position()
    ).orderBy("position")


def list_drivers(drivers: DataFrame) -> DataFrame:
    """Deduplicate the roster by exact `full_name` and sort it by team."""
    detail_columns = ["team_name", "driver_number", "country_code"]
    unique_drivers = first_per_key(
        drivers.select("full_name", *detail_columns),
        ["full_name"],
        asc_nulls_last(detail_columns),
    )
    return unique_drivers.orderBy(asc_nulls_first("team_name"), "full_name")


def season_top_drivers(
    spark: SparkSession, data_dir: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Return the ten driver rows with the lowest mean race lap time in a season."""
    return top_drivers(build_driver_stats(DataFolder(spark, data_dir)), season)


def season_circuits(
    spark: SparkSession, data_dir: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Return ten rows of a season's circuit statistics."""
    return some_circuits(build_circuit_stats(DataFolder(spark, data_dir)), season)


def season_constructors(
    spark: SparkSession, data_dir: str, season: int = REPORT_SEASON
) -> DataFrame:
    """Return all teams in a season, ordered by mean pit stop duration."""
    return teams_by_stop_time(
        build_constructor_performance(DataFolder(spark, data_dir)), season
    )


def session_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded sessions by type."""
    return count_session_types(DataFolder(spark, data_dir).sessions)


def race_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key of every race session row. Per-race API requests fan out over these keys."""
    return DataFolder(spark, data_dir).sessions.filter(is_race()).select(*SESSION_KEY)


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct driver name with a team, car number and country."""
    return list_drivers(DataFolder(spark, data_dir).drivers)


def bronze_preview(
    spark: SparkSession, data_dir: str, table: str = "raw_laps", rows: int = 5
) -> DataFrame:
    """Preview the first rows of a raw table, without cleaning."""
    return first_rows(DataFolder(spark, data_dir).read(table), rows)


def session_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first silver sessions."""
    folder = DataFolder(spark, data_dir)
    return first_rows(
        clean_sessions(folder.sessions, folder.meetings).select(*_SESSION_PREVIEW), rows
    )


def lap_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview arbitrary silver laps. The scan is limited up front, since the lookup joins never drop rows."""
    folder = DataFolder(spark, data_dir)
    sample_laps = spark.createDataFrame(
        timed(folder.laps).select(*RAW_LAPS.names).limit(rows).toArrow(), RAW_LAPS
    )
    return first_rows(
        clean_laps(
            sample_laps, folder.drivers, folder.sessions, folder.meetings
        ).select(*_LAP_PREVIEW),
        rows,
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each timing table of a data folder."""
    folder = DataFolder(spark, data_dir)
    return union_all(
        folder.read(name).select(
            lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in TIMING_TABLES
    )
