"""Streaming season statistics and session leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null, union_all
from lapwright.operators.running import position, with_running_columns
from lapwright.plans.totals import (
    TOTALS_SCHEMA,
    lap_totals,
    mean_time,
    merge_totals,
    time_stddev,
)
from lapwright.schemas import (
    BIGINT,
    CAR_KEY,
    DOUBLE,
    SESSION_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.sources.updates import MergeTable, car_block
from lapwright.streaming.runner import filter_to_batch_sessions, start
from lapwright.timing import (
    filter_to_races,
    lap_time,
    plausible_lap_number,
    timed,
    with_roster,
)

_DRIVER_SEASON_KEY = ["driver_name", "team_name", "year"]
_DRIVER_RACE_SCHEMA = columns(
    driver_name=STRING, team_name=STRING, year=BIGINT, session_key=BIGINT
)
_METRICS_SCHEMA = columns(
    races=BIGINT,
    laps=BIGINT,
    avg_lap_sec=DOUBLE,
    best_lap_sec=DOUBLE,
    lap_stddev=DOUBLE,
)
_PACE_SCHEMA = columns(
    *(_DRIVER_RACE_SCHEMA[name] for name in _DRIVER_SEASON_KEY), *_METRICS_SCHEMA
)
_PACE_STATE_SCHEMA = columns(
    *_PACE_SCHEMA,
    *(field for field in TOTALS_SCHEMA if field.name != "laps"),
    home_session=BIGINT,
)
_LEADERBOARD_SCHEMA = columns(
    session_key=BIGINT,
    driver_number=BIGINT,
    position=BIGINT,
    current_lap=BIGINT,
    lap_started_at=TIMESTAMP,
    best_lap_sec=DOUBLE,
)


def start_driver_pace(
    namespace: Namespace,
    laps: DataFrame,
    sessions: DataFrame,
    drivers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each driver's season pace in `live_driver_pace`.

    Each season row stores running totals and stays in the partition of the session that created it, so a batch
    only updates the rows of its own drivers. `live_driver_races` tracks the races already counted, since a race's
    laps span many batches.
    """
    races_table = MergeTable(namespace, "live_driver_races", _DRIVER_RACE_SCHEMA)
    pace_table = MergeTable(
        namespace, "live_driver_pace", _PACE_STATE_SCHEMA, key="home_session"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        car_totals = materialize(lap_totals(timed(batch_df), CAR_KEY))
        race_totals = filter_to_races(
            car_totals, filter_to_batch_sessions(car_totals, sessions), "year"
        )
        driver_totals = with_roster(
            race_totals,
            filter_to_batch_sessions(car_totals, drivers),
            "driver_name",
            "team_name",
        )
        batch_totals, partitions = races_table.prepare(driver_totals)
        new_races = batch_totals.select(*_DRIVER_RACE_SCHEMA.names).subtract(
            races_table.read(partitions)
        )
        existing_totals = lookup_join(
            pace_table.read(),
            batch_totals.select(*_DRIVER_SEASON_KEY).distinct(),
            _DRIVER_SEASON_KEY,
            "left_semi",
            nulls_match=True,
        )
        updated_pace = _season_pace(
            union_all(
                [existing_totals, batch_totals, new_races.withColumn("races", lit(1))]
            )
        )
        # Upsert the races last: if the job fails between the writes, the pace table has already recorded this batch.
        pace_table.upsert(updated_pace, _DRIVER_SEASON_KEY, batch_id)
        races_table.upsert(new_races, _DRIVER_RACE_SCHEMA.names, batch_id)

    return start(namespace, "live_driver_pace", laps, process_batch, every)


def _season_pace(partial_totals: DataFrame) -> DataFrame:
    home_session = coalesce(F.min("home_session"), F.min("session_key")).alias(
        "home_session"
    )
    metrics = {
        "avg_lap_sec": mean_time(),
        "best_lap_sec": col("best_time"),
        "lap_stddev": time_stddev(),
    }
    return merge_totals(
        partial_totals, _DRIVER_SEASON_KEY, F.sum("races").alias("races"), home_session
    ).withColumns(metrics)


def start_leaderboard(
    namespace: Namespace, laps: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each car's position and best lap in `live_leaderboard`.

    Cars are ranked by highest lap number, then by earliest start of that lap. Only the sessions in a batch are
    re-ranked.
    """
    leaderboard_table = MergeTable(
        namespace, "live_leaderboard", _LEADERBOARD_SCHEMA, car_block()
    )
    lap_events = laps.filter(
        all_not_null([*CAR_KEY, "started_at"]) & plausible_lap_number().isNotNull()
    ).select(
        *CAR_KEY,
        col("lap_number").alias("current_lap"),
        col("started_at").alias("lap_started_at"),
        when(lap_time() > 0, lap_time()).alias("best_lap_sec"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_progress, partitions = leaderboard_table.prepare(
            _aggregate_car_progress(batch_df)
        )
        merged_progress = _aggregate_car_progress(
            union_all(
                [
                    filter_to_batch_sessions(
                        batch_progress, leaderboard_table.read_ranges(partitions)
                    ),
                    batch_progress,
                ]
            )
        )
        order_by = [desc("current_lap"), "lap_started_at", "driver_number"]
        leaderboard_table.upsert(
            with_running_columns(
                merged_progress, SESSION_KEY, order_by, position=position()
            ),
            CAR_KEY,
            batch_id,
        )

    return start(namespace, "live_leaderboard", lap_events, process_batch, every)


def _aggregate_car_progress(lap_events: DataFrame) -> DataFrame:
    """Return each car's highest lap number, the earliest start time of that lap, and its best lap time."""
    started_at = col("lap_started_at")
    return lap_events.groupBy(*CAR_KEY).agg(
        F.max("current_lap").alias("current_lap"),
        min_by(started_at, struct(-col("current_lap"), started_at)).alias(
            "lap_started_at"
        ),
        F.min("best_lap_sec").alias("best_lap_sec"),
    )


def stream_driver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw laps and return each driver's season pace."""
    namespace = Namespace.scratch(spark)
    data = DataFolder(spark, data_dir)
    start_driver_pace(
        namespace, data.stream("raw_laps"), data.sessions, data.drivers
    ).awaitTermination()
    return namespace.table("live_driver_pace").select(*_PACE_SCHEMA.names)


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw laps and return the leaderboard for each session."""
    namespace = Namespace.scratch(spark)
    start_leaderboard(
        namespace, DataFolder(spark, data_dir).stream("raw_laps")
    ).awaitTermination()
    return namespace.table("live_leaderboard").drop("part")
