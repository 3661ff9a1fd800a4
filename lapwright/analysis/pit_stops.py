"""Pit stop analysis: crew performance, time loss per stop and strategy outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_millis,
    when,
)

from lapwright.functions.numbers import exact_sum, round_half_up, to_thousandths
from lapwright.operators.joins import lookup_join
from lapwright.operators.quantiles import exact_percentiles
from lapwright.operators.rows import all_not_null
from lapwright.operators.running import (
    previous,
    with_running_columns_by_bucket,
    with_rank,
)
from lapwright.schemas import CAR_KEY, SESSION_LAP_KEY, LAP_KEY, SESSION_KEY
from lapwright.sources.folder import DataFolder
from lapwright.timing import (
    car_medians,
    get_latest_laps,
    filter_to_races,
    race_laps_with_bucket_width,
    pit_stop_lap_keys,
    timed,
    with_roster,
)


def find_undercuts(
    laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame, within_laps: int = 3
) -> DataFrame:
    """Find pit stops made up to `within_laps` laps before the car directly ahead pitted, and flag successful undercuts.

    The outcome is evaluated two laps after the rival's stop, when both cars have completed their out-laps.
    """
    driver_number = col("driver_number")
    lap_number = col("lap_number")
    timestamped_laps = race_laps_with_bucket_width(laps, sessions).filter(
        all_not_null([*LAP_KEY, "started_at"])
    )
    # Aggregate both columns as one struct so that all three downstream branches reuse the same shuffle.
    earliest = F.min(struct(col("started_at").alias("start"), "cell_ms"))
    earliest_starts = (
        timestamped_laps.groupBy(*LAP_KEY)
        .agg(earliest.alias("earliest"))
        .select(*LAP_KEY, "earliest.*")
    )
    time_bucket = floor(unix_millis("start") / col("cell_ms"))
    track_order = with_running_columns_by_bucket(
        earliest_starts,
        SESSION_LAP_KEY,
        time_bucket,
        ["start", driver_number],
        rival_number=previous(driver_number),
    )
    lap_starts = earliest_starts.drop("cell_ms")
    stops = pit_stop_lap_keys(pit_stops)

    rival_stops = stops.toDF(*SESSION_KEY, "rival_number", "rival_stop_lap")
    next_rival_stops = (
        track_order.join(stops, LAP_KEY)
        .withColumn(
            "rival_stop_lap", explode(sequence(lap_number, lap_number + within_laps))
        )
        .join(rival_stops, rival_stops.columns)
        .groupBy(*CAR_KEY, lap_number.alias("stop_lap"), "rival_number")
        .agg(F.min("rival_stop_lap").alias("rival_stop_lap"))
    )
    attempts = next_rival_stops.filter(col("rival_stop_lap") > col("stop_lap"))

    rival_starts = lap_starts.toDF(
        *SESSION_KEY, "rival_number", "lap_number", "rival_start"
    )
    return (
        attempts.withColumn("lap_number", col("rival_stop_lap") + 2)
        .join(lap_starts, LAP_KEY, "left")
        .join(rival_starts, [*SESSION_KEY, "rival_number", "lap_number"], "left")
        .select(
            *attempts.columns, (col("start") < col("rival_start")).alias("succeeded")
        )
    )


def rank_crews(
    pit_stops: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Summarize pit stop durations per team and season, ranked by median excess over the race median.

    Comparing within a race controls for differences in pit lane length.
    """
    duration = col("duration")
    stops = pit_stops.filter(col("pit_duration") > 0).withColumn(
        "duration", to_thousandths(col("pit_duration"))
    )
    race_medians = filter_to_races(
        exact_percentiles(stops, SESSION_KEY, duration, race_median=0.5),
        sessions,
        "year",
    )
    team_stops = with_roster(stops, drivers, "team_name").filter(
        col("team_name").isNotNull()
    )
    group_keys = ["team_name", "year"]
    unpivoted = (
        lookup_join(team_stops, race_medians, SESSION_KEY, "inner")
        .withColumn("excess", duration - col("race_median"))
        .unpivot(group_keys, ["duration", "excess"], "measure", "millis")
    )

    def get_percentile_seconds(measure: str, percentile: str) -> Column:
        return round_half_up(
            F.max(when(col("measure") == measure, col(percentile))) / 1e3, 5
        )

    crew_stats = (
        exact_percentiles(
            unpivoted, [*group_keys, "measure"], col("millis"), p50=0.5, p90=0.9
        )
        .groupBy(*group_keys)
        .agg(
            F.max("counted").alias("stops"),
            get_percentile_seconds("duration", "p50").alias("median_sec"),
            get_percentile_seconds("duration", "p90").alias("p90_sec"),
            get_percentile_seconds("excess", "p50").alias("median_excess_sec"),
        )
    )
    return with_rank(crew_stats, ["year"], col("median_excess_sec"), "crew_rank")


def compute_pit_loss_by_circuit(
    pit_stops: DataFrame, laps: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute the median pit stop time loss per circuit: in-lap plus out-lap, minus twice the car's median lap."""
    latest_laps = get_latest_laps(laps)
    lap_number = col("lap_number")
    in_out_lap_keys = pit_stop_lap_keys(pit_stops).select(
        *CAR_KEY,
        lap_number.alias("stop_lap"),
        explode(array(lap_number, lap_number + 1)).alias("lap_number"),
    )
    stop_totals = (
        timed(latest_laps)
        .join(in_out_lap_keys, LAP_KEY)
        .groupBy(*CAR_KEY, "stop_lap")
        .agg(
            exact_sum(col("lap_time_seconds")).alias("taken"), count("*").alias("laps")
        )
        .filter(col("laps") == 2)
    )
    loss = col("taken") - 2 * col("car_median")
    losses = lookup_join(stop_totals, car_medians(latest_laps), CAR_KEY).withColumn(
        "loss", loss
    )
    return exact_percentiles(
        filter_to_races(losses, sessions, "circuit"),
        ["circuit"],
        col("loss"),
        median=0.5,
    ).select(
        "circuit",
        col("counted").alias("stops"),
        round_half_up(col("median") / 1e3, 4).alias("median_loss_sec"),
    )


def compute_podium_rate_by_strategy(
    podiums: DataFrame, pit_stops: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute the podium rate by circuit and number of pit stops.

    Races with no pit data are excluded, since missing data is indistinguishable from a zero-stop strategy.
    """
    races_with_pit_data = filter_to_races(
        pit_stops.select(*SESSION_KEY).distinct(), sessions, "circuit"
    )
    strategies = (
        pit_stop_lap_keys(pit_stops)
        .groupBy(*CAR_KEY)
        .agg(count("*").alias("stops"), F.min("lap_number").alias("first"))
    )
    return (
        lookup_join(
            podiums.join(strategies, CAR_KEY, "left"),
            races_with_pit_data,
            SESSION_KEY,
            "inner",
        )
        .groupBy("circuit", coalesce("stops", lit(0)).alias("stop_count"))
        .agg(
            count("*").alias("starts"),
            count_if(col("podium") == 1).alias("podiums"),
            avg((col("podium") == 1).cast("int")).alias("podium_rate"),
            avg("first").alias("avg_first_stop_lap"),
        )
    )


def undercut_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars that pitted shortly before the car ahead, and whether they gained the position."""
    data = DataFolder(spark, data_dir)
    return find_undercuts(data.laps, data.pit_stops, data.sessions)


def pit_stop_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pit crews by stop duration relative to other stops in the same race."""
    data = DataFolder(spark, data_dir)
    return rank_crews(data.pit_stops, data.sessions, data.drivers)


def pit_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median race time lost per pit stop at each circuit."""
    data = DataFolder(spark, data_dir)
    return compute_pit_loss_by_circuit(data.pit_stops, data.laps, data.sessions)


def pit_strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the podium rate of one-stop, two-stop and other strategies at each circuit."""
    data = DataFolder(spark, data_dir)
    return compute_podium_rate_by_strategy(data.podiums, data.pit_stops, data.sessions)
