"""Schemas and key columns of the timing tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

SESSION_KEY = ["session_key"]
# A car number identifies a driver only within a single session.
CAR_KEY = ["session_key", "driver_number"]
LAP_KEY = ["session_key", "driver_number", "lap_number"]
# Groups the same lap number across all cars in a session.
SESSION_LAP_KEY = ["session_key", "lap_number"]
# Groups a team's cars within a session.
SESSION_TEAM_KEY = ["session_key", "team_name"]
DRIVER_TEAM_KEY = ["driver_name", "team_name"]
REQUEST_KEY = ["base_url", "endpoint", "params"]


def columns(*base_fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


# Fields expected in every API response. Any additional fields are inferred.
BRONZE_MEETINGS = columns(meeting_key=BIGINT, meeting_name=STRING, year=BIGINT)
BRONZE_SESSIONS = columns(
    session_key=BIGINT,
    meeting_key=BIGINT,
    year=BIGINT,
    session_type=STRING,
    circuit_short_name=STRING,
    location=STRING,
    country_name=STRING,
    date_start=STRING,
    date_end=STRING,
)
BRONZE_DRIVERS = columns(
    session_key=BIGINT,
    driver_number=BIGINT,
    full_name=STRING,
    name_acronym=STRING,
    team_name=STRING,
    team_colour=STRING,
    country_code=STRING,
)
BRONZE_LAPS = columns(
    session_key=BIGINT,
    driver_number=BIGINT,
    lap_number=BIGINT,
    duration_sector_1=DOUBLE,
    duration_sector_2=DOUBLE,
    duration_sector_3=DOUBLE,
    lap_duration=DOUBLE,
    is_pit_out_lap=BOOLEAN,
)
BRONZE_PIT_STOPS = columns(
    session_key=BIGINT, driver_number=BIGINT, pit_duration=DOUBLE
)
BRONZE_WEATHER = columns(
    session_key=BIGINT,
    air_temperature=DOUBLE,
    track_temperature=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    rainfall=BIGINT,
)

# Data folder table schemas. The raw schemas extend bronze with the fields that the analyses need.
RAW_SESSIONS = columns(*BRONZE_SESSIONS, session_name=STRING)
RAW_LAPS = columns(
    *BRONZE_LAPS, started_at=TIMESTAMP, trap_speed=BIGINT, received_at=TIMESTAMP
)
RAW_PIT_STOPS = columns(*BRONZE_PIT_STOPS, lap_number=BIGINT, entered_at=TIMESTAMP)
RAW_WEATHER = columns(*BRONZE_WEATHER, measured_at=TIMESTAMP)
PODIUM_LABELS = columns(session_key=BIGINT, driver_number=BIGINT, podium=INT)
API_RESPONSES = columns(
    response_id=BIGINT,
    base_url=STRING,
    endpoint=STRING,
    params=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

ANALYST_QUESTIONS = columns(question_id=BIGINT, question=STRING)

TIMING_TABLES = {
    "raw_meetings": BRONZE_MEETINGS,
    "raw_sessions": RAW_SESSIONS,
    "raw_drivers": BRONZE_DRIVERS,
    "raw_laps": RAW_LAPS,
    "raw_pit_stops": RAW_PIT_STOPS,
    "raw_weather": RAW_WEATHER,
    "podium_labels": PODIUM_LABELS,
    "api_responses": API_RESPONSES,
}
FOLDER_TABLES = {**TIMING_TABLES, "analyst_questions": ANALYST_QUESTIONS}
