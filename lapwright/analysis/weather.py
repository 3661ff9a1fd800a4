"""Weather analysis: conditions per lap, rain periods, and their effect on pace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    sqrt,
    var_pop,
    when,
)

from lapwright.functions.numbers import exact_mean, mean_from_sum
from lapwright.operators.joins import asof_join
from lapwright.operators.rows import (
    all_not_null,
    first_per_key,
    asc_nulls_last,
    create_literal_df,
    union_all,
)
from lapwright.operators.running import sum_before, with_running_columns
from lapwright.plans.totals import lap_totals
from lapwright.schemas import LAP_KEY, SESSION_KEY, STRING, columns
from lapwright.sources.folder import DataFolder
from lapwright.timing import filter_to_races, is_raining, session_medians, timed

READING_KEY = [*SESSION_KEY, "measured_at"]
CONDITION_COLUMNS = ["air_temperature", "track_temperature", "humidity", "wind_speed"]


def attach_weather(
    laps: DataFrame, weather: DataFrame, max_age_seconds: int = 300
) -> DataFrame:
    """Join each timed lap to the latest weather reading as of its start, within `max_age_seconds`."""
    readings = first_per_key(
        weather.filter(all_not_null(READING_KEY)),
        READING_KEY,
        asc_nulls_last([*CONDITION_COLUMNS, "rainfall"]),
    )
    return asof_join(
        timed(laps).select(*LAP_KEY, "started_at", "lap_time_seconds"),
        readings.select(
            *READING_KEY, "air_temperature", "track_temperature", "rainfall"
        ),
        SESSION_KEY,
        event_time="started_at",
        reading_time="measured_at",
        max_age_seconds=max_age_seconds,
    )


def find_rain_periods(weather: DataFrame) -> DataFrame:
    """Find each run of consecutive wet readings in a session, and the time of the dry reading that ended it."""
    readings = (
        weather.filter(all_not_null([*READING_KEY, "rainfall"]))
        .groupBy(*READING_KEY)
        .agg(bool_or(is_raining()).alias("wet"))
    )
    is_wet = col("wet")
    measured_at = col("measured_at")
    # The count of preceding dry readings groups a rain period with the dry reading that ends it.
    with_period_ids = with_running_columns(
        readings, SESSION_KEY, [measured_at], spell=sum_before((~is_wet).cast("int"))
    )
    return (
        with_period_ids.groupBy(*SESSION_KEY, "spell")
        .agg(
            F.min(when(is_wet, measured_at)).alias("first_wet_at"),
            F.max(when(is_wet, measured_at)).alias("last_wet_at"),
            count_if(is_wet).alias("wet_readings"),
            F.max(when(~is_wet, measured_at)).alias("dry_at"),
        )
        .filter(col("wet_readings") > 0)
        .drop("spell")
    )


def compare_wet_dry_pace(
    laps: DataFrame, sessions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compare each circuit's mean lap time in wet and dry races. Races without weather readings are excluded."""
    session_totals = lap_totals(timed(laps), SESSION_KEY)
    rain_flags = weather.groupBy(*SESSION_KEY).agg(bool_or(is_raining()).alias("wet"))
    is_wet = col("wet")

    def mean_where(condition: Column) -> Column:
        return mean_from_sum(
            F.sum(when(condition, col("time_sum"))), F.sum(when(condition, col("laps")))
        )

    return (
        filter_to_races(
            session_totals.join(rain_flags, SESSION_KEY), sessions, "circuit"
        )
        .groupBy("circuit")
        .agg(
            count_if(is_wet).alias("wet_races"),
            count_if(~is_wet).alias("dry_races"),
            mean_where(is_wet).alias("wet_avg_lap_sec"),
            mean_where(~is_wet).alias("dry_avg_lap_sec"),
            (mean_where(is_wet) / mean_where(~is_wet)).alias("wet_to_dry_ratio"),
        )
    )


def correlate_with_pace(
    laps: DataFrame, sessions: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the within-circuit correlation between a race's median lap time and each mean weather condition.

    Sums of squares are centred on each circuit's means and then pooled, which avoids a second pass.
    """
    conditions = weather.groupBy(*SESSION_KEY).agg(
        *(exact_mean(col(name)).alias(name) for name in CONDITION_COLUMNS)
    )
    observations = (
        filter_to_races(
            session_medians(laps).join(conditions, SESSION_KEY), sessions, "circuit"
        )
        .withColumn("y", col("session_median") / 1e3)
        .unpivot(["circuit", "y"], CONDITION_COLUMNS, "measure", "x")
        .filter(all_not_null(["circuit", "x"]))
    )
    race_count = count("*")
    circuit_stats = (
        observations.groupBy("measure", "circuit")
        .agg(
            race_count.alias("races"),
            (var_pop("x") * race_count).alias("xx"),
            (var_pop("y") * race_count).alias("yy"),
            (covar_pop("x", "y") * race_count).alias("xy"),
        )
        .filter(col("races") >= 2)
    )
    all_measures = create_literal_df(
        laps.sparkSession,
        [[name] for name in CONDITION_COLUMNS],
        columns(measure=STRING),
    )
    xx, yy, xy = F.sum("xx"), F.sum("yy"), F.sum("xy")
    has_variance = (xx > 0) & (yy > 0)
    return (
        union_all([circuit_stats, all_measures])
        .groupBy("measure")
        .agg(
            coalesce(F.sum("races"), lit(0)).alias("races"),
            when(has_variance, xy / sqrt(xx * yy)).alias("correlation"),
            when(has_variance, xy / xx).alias("slope"),
        )
    )


def laps_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lap with the latest weather reading as of its start time."""
    data = DataFolder(spark, data_dir)
    return attach_weather(data.laps, data.weather)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When it rained in each session."""
    return find_rain_periods(DataFolder(spark, data_dir).weather)


def wet_dry_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lap time per circuit in wet versus dry races."""
    data = DataFolder(spark, data_dir)
    return compare_wet_dry_pace(data.laps, data.sessions, data.weather)


def weather_pace_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of race pace with temperature, humidity and wind, controlling for circuit."""
    data = DataFolder(spark, data_dir)
    return correlate_with_pace(data.laps, data.sessions, data.weather)
