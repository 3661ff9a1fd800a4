"""Qualifying analysis: how well grid position predicts finishing position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    try_divide,
    var_pop,
)

from lapwright.analysis.races import get_last_laps
from lapwright.functions.numbers import round_half_up
from lapwright.operators.joins import lookup_join
from lapwright.operators.running import position, with_running_columns
from lapwright.schemas import CAR_KEY, SESSION_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.timing import is_race, timed


def get_grid_and_finish_positions(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return `grid` and `finish` positions among each race's classified cars with a qualifying time that weekend."""
    session_attrs = sessions.groupBy(*SESSION_KEY).agg(
        F.min("meeting_key").alias("meeting_key"),
        F.min("circuit_short_name").alias("circuit"),
        bool_or(is_race()).alias("is_race"),
        bool_or(col("session_type") == "Qualifying").alias("is_qualifying"),
    )
    entrant_key = ["meeting_key", "driver_number"]
    best_laps = (
        timed(laps).groupBy(*CAR_KEY).agg(F.min("lap_time_seconds").alias("best"))
    )
    qualifying_by_entrant = lookup_join(
        best_laps, session_attrs.filter("is_qualifying"), SESSION_KEY, "inner"
    ).groupBy(*entrant_key)
    qualifying_times = qualifying_by_entrant.agg(
        round_half_up(F.min("best"), 3).alias("qualifying_time")
    )

    finishers = lookup_join(
        get_last_laps(laps), session_attrs.filter("is_race"), SESSION_KEY, "inner"
    )
    entries = materialize(
        lookup_join(finishers, qualifying_times, entrant_key, "inner")
    )
    with_grid = with_running_columns(
        entries, SESSION_KEY, ["qualifying_time", "driver_number"], grid=position()
    )
    with_finish = with_running_columns(
        with_grid,
        SESSION_KEY,
        [desc("last_lap"), "end_ms", "driver_number"],
        finish=position(),
    )
    return with_finish.select(*CAR_KEY, "circuit", "grid", "finish")


def compute_grid_advantage(positions: DataFrame) -> DataFrame:
    """Compute wins from pole, mean absolute position change and grid-to-finish correlation for each circuit."""
    grid, finish = col("grid"), col("finish")
    # Finish positions are a permutation of grid positions, so both have the same variance.
    correlation = try_divide(covar_pop(grid, finish), var_pop(grid))
    return positions.groupBy("circuit").agg(
        count_if(grid == 1).alias("races"),
        count("*").alias("starts"),
        count_if((grid == 1) & (finish == 1)).alias("pole_wins"),
        avg(F.abs(grid - finish)).alias("avg_places_changed"),
        correlation.alias("grid_finish_correlation"),
    )


def qualifying_to_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well qualifying order predicts the race result at each circuit."""
    data = DataFolder(spark, data_dir)
    return compute_grid_advantage(
        get_grid_and_finish_positions(data.laps, data.sessions)
    )
