"""Driver analysis: team history, pace relative to the field and to teammates, and podium standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from lapwright.functions.numbers import round_to_integer
from lapwright.operators.joins import lookup_join
from lapwright.operators.pairs import generate_pairs
from lapwright.operators.rows import all_not_null, asc_nulls_last
from lapwright.operators.running import (
    following,
    leading,
    position,
    previous,
    sum_before,
    with_running_columns,
    with_rank,
)
from lapwright.schemas import CAR_KEY, SESSION_TEAM_KEY, DRIVER_TEAM_KEY, SESSION_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.timing import (
    build_calendar,
    car_medians,
    filter_to_races,
    race_pace,
    deduplicate_roster,
    with_roster,
)


def build_team_history(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each driver's teams.

    Each row covers consecutive appearances for one team and is valid until the driver's next row starts.
    """
    roster = (
        deduplicate_roster(drivers)
        .filter(all_not_null([*CAR_KEY, *DRIVER_TEAM_KEY]))
        .select(*SESSION_KEY, *DRIVER_TEAM_KEY)
        .distinct()
    )
    session_starts = (
        build_calendar(sessions)
        .select(*SESSION_KEY, "start")
        .filter(all_not_null(["start"]))
    )
    team, start = col("team_name"), col("start")
    appearances = with_running_columns(
        lookup_join(roster, session_starts, SESSION_KEY, "inner"),
        ["driver_name"],
        [start, *SESSION_KEY, team],
        so_far=position(),
        debut=leading(start),
        next_team=following(team),
        valid_to=following(start),
    )
    # Keep only the last appearance of each tenure: all output columns derive from it and the previous tenure's.
    tenures = with_running_columns(
        appearances.filter(~team.eqNullSafe(col("next_team"))),
        ["driver_name"],
        ["so_far"],
        spell=position(),
        before=previous(struct("so_far", "valid_to")),
    )
    return tenures.select(
        "driver_name",
        "spell",
        team,
        coalesce("before.valid_to", "debut").alias("valid_from"),
        "valid_to",
        (col("so_far") - coalesce("before.so_far", lit(0))).alias("appearances"),
    )


def compute_relative_pace(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Aggregate pace ratios per driver and season. A ratio below 1 is faster than the field, regardless of circuit."""
    return (
        with_roster(race_pace(laps, sessions), drivers, "driver_name")
        .filter(all_not_null(["driver_name"]))
        .groupBy("driver_name", "year")
        .agg(
            count("*").alias("starts"),
            avg("ratio").alias("avg_ratio"),
            F.min("ratio").alias("best_ratio"),
            F.max("ratio").alias("worst_ratio"),
        )
    )


def compute_team_car_pace(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute the median lap time per race for each car with a known driver and team, in units of 0.1 ms."""
    cars = filter_to_races(
        with_roster(car_medians(laps), drivers, *DRIVER_TEAM_KEY).filter(
            all_not_null(DRIVER_TEAM_KEY)
        ),
        sessions,
        "year",
    )
    return cars.select(
        *SESSION_TEAM_KEY,
        "year",
        "driver_name",
        round_to_integer(col("car_median") * 10).alias("pace"),
    )


def compute_head_to_head(car_pace: DataFrame) -> DataFrame:
    """Compute the season head-to-head record for each pair of race teammates in `compute_team_car_pace` output."""
    entry_counts = materialize(
        car_pace.groupBy(*car_pace.columns).agg(count("*").alias("cars"))
    )
    pair_count = col("a.cars") * col("b.cars")
    gap = col("a.pace") - col("b.pace")
    return (
        generate_pairs(entry_counts, SESSION_TEAM_KEY, "driver_name")
        .groupBy(
            col("a.year").alias("year"),
            "team_name",
            col("a.driver_name").alias("driver_a"),
            col("b.driver_name").alias("driver_b"),
        )
        .agg(
            F.sum(pair_count).alias("duels"),
            F.sum(when(gap < 0, pair_count).otherwise(0)).alias("wins_a"),
            F.sum(when(gap > 0, pair_count).otherwise(0)).alias("wins_b"),
            (F.sum(gap * pair_count) / 1e4).alias("total_gap_sec"),
        )
    )


def build_podium_standings(
    podiums: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute starts, podiums and the longest podium streak per driver and season, ranked by podium count."""
    driver_results = with_roster(podiums, drivers, "driver_name").filter(
        all_not_null(["driver_name"])
    )
    starts = lookup_join(
        driver_results,
        build_calendar(sessions).select(*SESSION_KEY, "year", "start"),
        SESSION_KEY,
    )
    group_keys = ["driver_name", "year"]
    is_podium = col("podium") == 1
    # Gaps and islands: podiums in the same streak have the same number of preceding non-podium results.
    with_streak_id = with_running_columns(
        starts,
        group_keys,
        asc_nulls_last(["start", *CAR_KEY]),
        streak=sum_before((~is_podium).cast("int")),
    )
    streaks = with_streak_id.groupBy(*group_keys, "streak").agg(
        count("*").alias("starts"), count_if(is_podium).alias("length")
    )
    standings = streaks.groupBy(*group_keys).agg(
        F.sum("starts").alias("starts"),
        F.sum("length").alias("podiums"),
        F.max("length").alias("longest_streak"),
    )
    return with_rank(standings, ["year"], -col("podiums"), "season_rank")


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team history, with validity ranges for looking up mid-season changes."""
    data = DataFolder(spark, data_dir)
    return build_team_history(data.drivers, data.sessions)


def driver_relative_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drivers across circuits by their season pace relative to the field."""
    data = DataFolder(spark, data_dir)
    return compute_relative_pace(data.laps, data.sessions, data.drivers)


def teammate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' race pace head-to-head in each season."""
    data = DataFolder(spark, data_dir)
    return compute_head_to_head(
        compute_team_car_pace(data.laps, data.sessions, data.drivers)
    )


def season_podium_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return starts, podiums and the longest podium streak for each driver and season."""
    data = DataFolder(spark, data_dir)
    return build_podium_standings(data.podiums, data.sessions, data.drivers)
