"""Silver layer: typed, cleaned and enriched sessions and laps.

Lookup joins keep unmatched rows. Only the roster is deduplicated, to one entry per car; a duplicate
session or meeting fans out the rows that reference it. Undeclared columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from logging import getLogger
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from lapwright.functions.text import quoted
from lapwright.functions.times import iso_instant
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import create_literal_df
from lapwright.plans.inputs import RawInputs
from lapwright.schemas import (
    BIGINT,
    BOOLEAN,
    CAR_KEY,
    DOUBLE,
    INT,
    SESSION_KEY,
    STRING,
    columns,
)
from lapwright.session import run_concurrently
from lapwright.sources.folder import DataFolder, repartition_small_scan
from lapwright.sources.namespace import Namespace
from lapwright.timing import (
    ROSTER_FIELDS,
    SECTORS,
    lap_time,
    plausible_lap_number,
    deduplicate_roster,
)

log = getLogger(__name__)

# Session columns joined onto each lap, mapped to their output names.
SESSION_ATTRIBUTES = {
    "session_type": "session_type",
    "meeting_name": "meeting_name",
    "location": "meeting_location",
    "country_name": "country_name",
    "year": "year",
    "circuit_short_name": "circuit",
}


class TableFlow(NamedTuple):
    """Row counts for a silver table: read from the source, after the lookup joins, and written."""

    table_name: str
    rows_read: int
    rows_joined: int
    rows_written: int


def clean_sessions(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Add the meeting name to sessions and parse their dates as timestamps. Unparseable dates become null."""
    sessions = _prefix_conflicting_columns(sessions, ["meeting_name"])
    enriched_sessions = lookup_join(
        sessions, meetings.select("meeting_key", "meeting_name"), ["meeting_key"]
    )
    return _move_keys_first(
        enriched_sessions.withColumns(_session_conversions()), ["meeting_key"]
    )


def select_session_attributes(sessions: DataFrame) -> DataFrame:
    """Select and rename the silver session columns used to enrich laps."""
    return sessions.select(
        *SESSION_KEY,
        *(col(name).alias(alias) for name, alias in SESSION_ATTRIBUTES.items()),
    )


def enrich_laps(laps: DataFrame, roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join roster and silver session attributes onto all laps, cast their columns and derive lap times.

    Values that cannot be cast become null.
    """
    laps = _prefix_conflicting_columns(
        laps,
        [
            *ROSTER_FIELDS.values(),
            *SESSION_ATTRIBUTES.values(),
            "lap_time_seconds",
            "is_pit_lap",
        ],
    )
    # Build the per-car lookup first so that laps are shuffled at most once, and never by session key alone.
    car_lookup = lookup_join(
        lookup_join(laps.select(*CAR_KEY).distinct(), roster, CAR_KEY),
        select_session_attributes(sessions),
        SESSION_KEY,
    )
    enriched_laps = lookup_join(laps, car_lookup, CAR_KEY, nulls_match=True)
    derived_columns = {
        "lap_time_seconds": lap_time(),
        "is_pit_lap": col("is_pit_out_lap").try_cast(BOOLEAN).cast(INT),
    }
    return _move_keys_first(
        enriched_laps.withColumns(_lap_conversions()).withColumns(derived_columns),
        CAR_KEY,
    )


def filter_valid_laps(enriched_laps: DataFrame) -> DataFrame:
    """Keep laps with a positive lap time. Slow laps, such as pit and red-flag laps, are valid."""
    return enriched_laps.filter(col("lap_time_seconds") > 0)


def clean_laps(
    laps: DataFrame, drivers: DataFrame, sessions: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Build silver laps from four raw tables, without writing anything."""
    return filter_valid_laps(
        enrich_laps(
            laps, deduplicate_roster(drivers), clean_sessions(sessions, meetings)
        )
    )


def refresh_silver(
    namespace: Namespace, raw: RawInputs | None = None, *, strict: bool = False
) -> list[TableFlow]:
    """Overwrite both silver tables from `raw`, which defaults to the namespace's bronze tables.

    With `strict`, a value that cannot be converted fails the run before any write instead of becoming null.
    """
    raw = raw or RawInputs.from_bronze(namespace)
    if strict:
        _require_convertible(raw.sessions, _session_conversions())
        _require_convertible(raw.laps, _lap_conversions())
    sessions_write = namespace.replace(
        "silver_sessions", clean_sessions(raw.sessions, raw.meetings)
    )
    enriched_laps = enrich_laps(
        repartition_small_scan(raw.laps, CAR_KEY),
        deduplicate_roster(raw.drivers),
        namespace.table("silver_sessions"),
    )
    join_metrics = Observation()
    valid_laps = filter_valid_laps(
        enriched_laps.observe(join_metrics, count("*").alias("rows"))
    )
    laps_write, sessions_read, laps_read = run_concurrently(
        namespace.spark,
        [
            partial(namespace.replace, "silver_laps", valid_laps),
            raw.sessions.count,
            raw.laps.count,
        ],
    )
    row_counts = [
        TableFlow(
            sessions_write.table,
            sessions_read,
            sessions_write.rows,
            sessions_write.rows,
        ),
        TableFlow(
            laps_write.table, laps_read, join_metrics.get["rows"], laps_write.rows
        ),
    ]
    for counts in row_counts:
        log.info("%s: %d rows read, %d after the lookups, %d kept", *counts)
    return row_counts


def _session_conversions() -> dict[str, Column]:
    return {name: iso_instant(col(name)) for name in ("date_start", "date_end")}


def _lap_conversions() -> dict[str, Column]:
    durations = {
        name: col(name).try_cast(DOUBLE) for name in [*SECTORS, "lap_duration"]
    }
    return {**durations, "lap_number": plausible_lap_number()}


def _require_convertible(df: DataFrame, conversions: dict[str, Column]) -> None:
    error_messages = [
        when(converted.isNull(), concat(lit(f"{name}: "), col(name).cast(STRING)))
        for name, converted in conversions.items()
    ]
    if (
        first_error := df.select(coalesce(*error_messages).alias("complaint"))
        .dropna()
        .first()
    ):
        raise ValueError(f"Cannot convert {first_error.complaint}")


def _prefix_conflicting_columns(
    df: DataFrame, reserved_names: Iterable[str]
) -> DataFrame:
    """Add a `source_` prefix to input columns that collide with columns the silver layer adds."""
    reserved_names = set(reserved_names)
    return df.withColumnsRenamed(
        {
            name: f"source_{name}"
            for name in df.columns
            if name.lower() in reserved_names
        }
    )


def _move_keys_first(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, *(quoted(name) for name in df.columns if name not in keys))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables in a new namespace and report the counts of rows read, joined and written."""
    row_counts = refresh_silver(
        Namespace.scratch(spark), RawInputs.from_folder(DataFolder(spark, data_dir))
    )
    report_schema = columns(
        table_name=STRING, rows_read=BIGINT, rows_joined=BIGINT, rows_written=BIGINT
    )
    return create_literal_df(spark, row_counts, report_schema)


def silver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions with their meeting name and parsed start and end timestamps."""
    folder = DataFolder(spark, data_dir)
    sessions = clean_sessions(folder.read_all_columns("raw_sessions"), folder.meetings)
    return Namespace.scratch(spark).store("silver_sessions", sessions)


def silver_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid laps with driver, team and session attributes, filling missing lap times from sector times."""
    namespace = Namespace.scratch(spark)
    refresh_silver(namespace, RawInputs.from_folder(DataFolder(spark, data_dir)))
    return namespace.table("silver_laps")


def session_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster used by all lap and pit stop lookups, deduplicated by session and car."""
    return deduplicate_roster(DataFolder(spark, data_dir).drivers)
