"""Shared column expressions and base DataFrames used by most jobs.

The raw feeds contain duplicate, corrected and missing rows. These functions give all jobs a single
definition of a race, a car's roster entry, a lap's time and a lap's latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, lag, median, when
from pyspark.sql.types import StructType

from lapwright.functions.numbers import round_to_integer, to_thousandths
from lapwright.functions.times import iso_instant
from lapwright.operators.joins import lookup_join
from lapwright.operators.quantiles import exact_percentiles
from lapwright.operators.rows import all_not_null, first_per_key, asc_nulls_last
from lapwright.schemas import CAR_KEY, LAP_KEY, RAW_LAPS, SESSION_KEY

SECTORS = ["duration_sector_1", "duration_sector_2", "duration_sector_3"]

# Roster columns mapped to their output names, in the tie-break order used for deduplication.
ROSTER_FIELDS = {
    "full_name": "driver_name",
    "name_acronym": "driver_code",
    "team_name": "team_name",
    "team_colour": "team_colour",
    "country_code": "driver_country_code",
}


def is_race() -> Column:
    """Return true for races and sprints. The session type must match "Race" exactly."""
    return col("session_type") == "Race"


def is_raining() -> Column:
    """Return true if a reading reports rain. Other feed codes and null are treated as no rain."""
    return col("rainfall").eqNullSafe(1)


def sector_sum() -> Column:
    """Return the sum of the three sector times, or null if any is missing."""
    sector_1, sector_2, sector_3 = map(col, SECTORS)
    return sector_1 + sector_2 + sector_3


def lap_time() -> Column:
    """Return the reported lap time in seconds, falling back to the sum of the sector times."""
    return coalesce(col("lap_duration"), sector_sum())


def lap_millis() -> Column:
    """Convert `lap_time_seconds` to integer milliseconds for exact comparisons."""
    return round_to_integer(col("lap_time_seconds") * 1e3)


def plausible_lap_number() -> Column:
    """Cast the lap number to int, returning null for the overflow values that the feed sometimes sends."""
    return col("lap_number").try_cast("int")


def previous_lap_value(value: Column, lap_window: WindowSpec) -> Column:
    """Return `value` from lap `lap_number - 1` in a window of a car's laps, or null if that lap is missing."""
    return when(
        lag("lap_number").over(lap_window) == col("lap_number") - 1,
        lag(value).over(lap_window),
    )


def timed(laps: DataFrame) -> DataFrame:
    """Add `lap_time_seconds` and keep the laps where it is positive."""
    return laps.withColumn("lap_time_seconds", lap_time()).filter(
        col("lap_time_seconds") > 0
    )


def get_latest_laps(laps: DataFrame, schema: StructType = RAW_LAPS) -> DataFrame:
    """Return the most recently received version of each lap, dropping rows with a null key column.

    Ties are broken by the remaining columns of `schema` in ascending order.
    """
    tiebreak_cols = [
        name for name in schema.names if name not in (*LAP_KEY, "received_at")
    ]
    # Spark sorts fastest on the first key, and all rows of a very large race would tie on session_key.
    keys = ["driver_number", "session_key", "lap_number"]
    return first_per_key(
        laps.filter(all_not_null(LAP_KEY)),
        keys,
        [desc("received_at"), *asc_nulls_last(tiebreak_cols)],
    )


def pit_stop_lap_keys(pit_stops: DataFrame) -> DataFrame:
    """Return the distinct keys of laps that ended with a pit stop."""
    return pit_stops.filter(all_not_null(LAP_KEY)).select(*LAP_KEY).distinct()


def deduplicate_roster(drivers: DataFrame) -> DataFrame:
    """Keep one whole roster row per session and car, taking the first in sort order for determinism."""
    entries = first_per_key(drivers, CAR_KEY, asc_nulls_last(ROSTER_FIELDS))
    return entries.select(
        *CAR_KEY, *(col(field).alias(name) for field, name in ROSTER_FIELDS.items())
    )


def build_calendar(sessions: DataFrame) -> DataFrame:
    """Return one row per session with its `year`, `circuit` and `start`, taking the minimum of conflicting values."""
    return (
        sessions.filter(all_not_null(SESSION_KEY))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("year").alias("year"),
            F.min("circuit_short_name").alias("circuit"),
            F.min(iso_instant(col("date_start"))).alias("start"),
        )
    )


def races(sessions: DataFrame) -> DataFrame:
    """Return the calendar of race sessions."""
    return build_calendar(sessions.filter(is_race()))


def filter_to_races(
    df: DataFrame, sessions: DataFrame, *calendar_cols: str
) -> DataFrame:
    """Keep the rows from race sessions and add the given calendar columns."""
    return lookup_join(
        df, races(sessions).select(*SESSION_KEY, *calendar_cols), SESSION_KEY, "inner"
    )


def race_laps_with_bucket_width(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return race laps with `cell_ms`, the width of a time bucket in which about 20,000 cars cross the line.

    The estimate assumes 50 laps with the cars spread over one minute, and only affects partitioning: an ordinary
    race fits in one bucket, while very large races get narrower buckets as they grow.
    """
    bucket_widths = laps.groupBy(*SESSION_KEY).agg(
        ceil(20_000 * 50 * 60_000 / count("*")).alias("cell_ms")
    )
    return lookup_join(
        laps,
        bucket_widths.join(races(sessions), SESSION_KEY, "left_semi"),
        SESSION_KEY,
        "inner",
    )


def with_roster(df: DataFrame, drivers: DataFrame, *roster_cols: str) -> DataFrame:
    """Left join the given roster columns on the car key. Cars without a roster entry get nulls."""
    return lookup_join(
        df, deduplicate_roster(drivers).select(*CAR_KEY, *roster_cols), CAR_KEY
    )


def cars_with_roster(
    cars: DataFrame, drivers: DataFrame, *roster_cols: str
) -> DataFrame:
    """Left join the given roster columns to a DataFrame with one row per car.

    The join key cannot be skewed, so rows that were just grouped by car need no further shuffle.
    """
    return cars.join(
        deduplicate_roster(drivers).select(*CAR_KEY, *roster_cols), CAR_KEY, "left"
    )


def car_medians(laps: DataFrame) -> DataFrame:
    """Compute each car's median lap time per session, in milliseconds, as `car_median`.

    The aggregate keeps one count per distinct time, starting on the map side, and each lap
    contributes only one distinct time however often it is delivered.
    """
    laps_by_car = timed(laps).filter(all_not_null(CAR_KEY)).groupBy(*CAR_KEY)
    return laps_by_car.agg(
        median(to_thousandths(col("lap_time_seconds"))).alias("car_median")
    )


def session_medians(laps: DataFrame) -> DataFrame:
    """Compute the median lap time of each session, in milliseconds, as `session_median`."""
    lap_time_ms = to_thousandths(col("lap_time_seconds"))
    return exact_percentiles(
        timed(laps), SESSION_KEY, lap_time_ms, session_median=0.5
    ).drop("counted")


def race_pace(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the `ratio` of each car's median lap time to the overall race median, with the race's year."""
    race_medians = filter_to_races(session_medians(laps), sessions, "year")
    joined_medians = lookup_join(car_medians(laps), race_medians, SESSION_KEY, "inner")
    return joined_medians.select(
        *CAR_KEY, "year", (col("car_median") / col("session_median")).alias("ratio")
    )
