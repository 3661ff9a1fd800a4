"""Reports and analyses on the tables of a refreshed namespace. They are read-only and make no API requests."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapwright.jobs import discover_jobs
from lapwright.operators.rows import create_literal_df, union_all
from lapwright.plans.bronze import IngestionFailed
from lapwright.plans.landing import SEASONS
from lapwright.plans.refresh import refresh_all
from lapwright.plans.reports import (
    REPORT_SEASON,
    some_circuits,
    teams_by_stop_time,
    top_drivers,
)
from lapwright.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from lapwright.sources.api import RecordedApi
from lapwright.sources.folder import DataFolder, conform_to_schema
from lapwright.sources.namespace import Namespace

_GOLD_REPORTS = {
    "season_top_drivers": (top_drivers, "gold_driver_stats"),
    "season_circuits": (some_circuits, "gold_circuit_stats"),
    "season_constructors": (teams_by_stop_time, "gold_constructor_performance"),
}
_DIGEST_SCHEMA = columns(
    report=STRING,
    year=BIGINT,
    session_key=BIGINT,
    position=BIGINT,
    driver_name=STRING,
    team_name=STRING,
    driver_number=BIGINT,
    races=BIGINT,
    avg_lap_time_sec=DOUBLE,
    best_lap_time_sec=DOUBLE,
    total_pit_stops=BIGINT,
    avg_pit_duration_sec=DOUBLE,
    team_avg_lap_time=DOUBLE,
    last_lap=BIGINT,
    finished_at=TIMESTAMP,
    gap_ms=BIGINT,
)


def report(namespace: Namespace, job_name: str, season: int | None = None) -> DataFrame:
    """Run a job against a namespace. Season reports read the gold tables; all other jobs read bronze.

    `season` is passed to jobs that accept it. Supplying it for any other job raises `ValueError`.
    """
    if job_name in _GOLD_REPORTS:
        build_report, table = _GOLD_REPORTS[job_name]
        return build_report(
            namespace.table(table), REPORT_SEASON if season is None else season
        )
    job = discover_jobs()[job_name]
    if season is None:
        return job(namespace.spark, namespace)
    if "season" not in inspect.signature(job).parameters:
        raise ValueError(f"{job_name} covers all seasons and takes none")
    return job(namespace.spark, namespace, season=season)


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the recorded API, then report each season's top drivers, team rankings and race results."""
    namespace = Namespace.scratch(spark)
    try:
        refresh_all(namespace, RecordedApi(DataFolder(spark, data_dir).responses))
    except IngestionFailed:
        return create_literal_df(spark, [], _DIGEST_SCHEMA)
    season_reports = [
        (name, season)
        for name in ("season_top_drivers", "season_constructors")
        for season in SEASONS
    ]
    return union_all(
        conform_to_schema(
            report(namespace, name, season).withColumn("report", lit(name)),
            _DIGEST_SCHEMA,
        )
        for name, season in [*season_reports, ("race_classification", None)]
    )
