"""Race analysis: running order, finishing order and neutralised laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from lapwright.functions.numbers import round_to_integer
from lapwright.operators.joins import lookup_join
from lapwright.operators.quantiles import exact_percentiles
from lapwright.operators.rows import all_not_null
from lapwright.operators.running import (
    leading,
    position,
    previous,
    with_lookback_columns,
    with_running_columns,
    with_running_columns_by_bucket,
)
from lapwright.schemas import CAR_KEY, SESSION_LAP_KEY, LAP_KEY, SESSION_KEY
from lapwright.sources.folder import DataFolder
from lapwright.timing import (
    get_latest_laps,
    filter_to_races,
    race_laps_with_bucket_width,
    lap_millis,
    previous_lap_value,
    plausible_lap_number,
    timed,
)


def compute_lap_end_times(laps: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each valid lap's end time in epoch milliseconds as `end_ms`, along with any `extra_columns`."""
    valid_laps = timed(get_latest_laps(laps)).filter(
        col("started_at").isNotNull() & plausible_lap_number().isNotNull()
    )
    start_fraction_ms = pmod(unix_micros("started_at"), lit(1000)) / 1e3
    elapsed_ms = round_to_integer(
        start_fraction_ms + col("lap_time_seconds") * 1e3
    ).cast("bigint")
    return valid_laps.select(
        *LAP_KEY,
        *extra_columns,
        (unix_millis("started_at") + elapsed_ms).alias("end_ms"),
    )


def get_last_laps(laps: DataFrame) -> DataFrame:
    """Return each car's `last_lap` in a session and that lap's `end_ms`."""
    by_car = compute_lap_end_times(laps).groupBy(*CAR_KEY)
    return by_car.agg(
        F.max("lap_number").alias("last_lap"),
        max_by("end_ms", "lap_number").alias("end_ms"),
    )


def compute_finishing_order(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank the cars in each race by laps completed, then by finish time. Penalties are not applied."""
    last_lap = col("last_lap")
    end_ms = col("end_ms")
    ranked = with_running_columns(
        filter_to_races(get_last_laps(laps), sessions),
        SESSION_KEY,
        [last_lap.desc(), end_ms, "driver_number"],
        position=position(),
        winner=leading(struct(last_lap, end_ms)),
    )
    laps_behind = col("winner.last_lap") - last_lap
    return ranked.select(
        *CAR_KEY,
        "position",
        last_lap,
        timestamp_millis(end_ms).alias("finished_at"),
        laps_behind.alias("laps_behind"),
        when(laps_behind == 0, end_ms - col("winner.end_ms")).alias("gap_ms"),
    )


def build_lap_chart(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each car's position and gaps at the end of every race lap, and the positions gained on that lap."""
    end_ms = col("end_ms")
    lap_position = col("position")
    ranked = with_running_columns_by_bucket(
        compute_lap_end_times(race_laps_with_bucket_width(laps, sessions), "cell_ms"),
        SESSION_LAP_KEY,
        floor(end_ms / col("cell_ms")),
        [end_ms, "driver_number"],
        position=position(),
        leader_end=leading(end_ms),
        end_ahead=previous(end_ms),
    )
    chart = ranked.select(
        *LAP_KEY,
        lap_position,
        (end_ms - col("leader_end")).alias("gap_to_leader_ms"),
        (end_ms - col("end_ahead")).alias("gap_ahead_ms"),
    )
    return with_lookback_columns(
        chart,
        CAR_KEY,
        "lap_number",
        1,
        lambda window: {
            "places_gained": previous_lap_value(lap_position, window) - lap_position
        },
    )


def find_slow_periods(
    laps: DataFrame,
    sessions: DataFrame,
    min_lap_count: int = 3,
    threshold_percent: int = 120,
) -> DataFrame:
    """Find runs of consecutive laps whose median time exceeds `threshold_percent` of the race median."""
    valid_laps = timed(laps).filter(all_not_null(SESSION_LAP_KEY))
    lap_medians = exact_percentiles(
        valid_laps, SESSION_LAP_KEY, lap_millis(), lap_median=0.5
    ).filter(col("counted") >= min_lap_count)
    race_medians = filter_to_races(
        exact_percentiles(valid_laps, SESSION_KEY, lap_millis(), race_median=0.5).drop(
            "counted"
        ),
        sessions,
    )
    lap_median = col("lap_median")
    race_median = col("race_median")
    lap_number = col("lap_number")
    slow_laps = lookup_join(lap_medians, race_medians, SESSION_KEY, "inner").filter(
        lap_median * 100 > race_median * threshold_percent
    )
    # Gaps and islands: lap number minus row number is constant within a run of consecutive slow laps.
    return (
        with_running_columns(slow_laps, SESSION_KEY, [lap_number], place=position())
        .groupBy(*SESSION_KEY, (lap_number - col("place")).alias("run"))
        .agg(
            F.min(lap_number).alias("first_lap"),
            F.max(lap_number).alias("last_lap"),
            F.max(lap_median / race_median).alias("peak_ratio"),
        )
        .drop("run")
    )


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finishing order of each race, derived from lap timing."""
    data = DataFolder(spark, data_dir)
    return compute_finishing_order(data.laps, data.sessions)


def lap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lap chart of every race."""
    data = DataFolder(spark, data_dir)
    return build_lap_chart(data.laps, data.sessions)


def neutralised_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of consecutive laps in which the whole field was slow, such as under a safety car or red flag."""
    data = DataFolder(spark, data_dir)
    return find_slow_periods(data.laps, data.sessions)
