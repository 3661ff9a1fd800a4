"""Point-in-time driver and team features for each car, as of the start of each race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null
from lapwright.operators.running import sum_before, with_running_columns
from lapwright.schemas import CAR_KEY, SESSION_KEY
from lapwright.session import materialize, work_scope
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.timing import races, deduplicate_roster, timed

_STORED_FEATURES = [
    *CAR_KEY,
    "driver_starts",
    "driver_podiums",
    "team_starts",
    "team_podiums",
    "driver_pace",
    "podium",
]


def build_pre_race_form(
    sessions: DataFrame, drivers: DataFrame, laps: DataFrame, podiums: DataFrame
) -> DataFrame:
    """Return one row per car on each race's roster, with the year, start time, label and historical features.

    The driver and the team each get counts of `starts`, `labelled` starts and `podiums` over
    races that began strictly earlier. `driver_pace` is the mean ratio of the driver's best lap to
    the fastest lap in those races. A race with a null start time has no history and is excluded
    from the history of other races.
    """
    best_laps = (
        timed(laps).groupBy(*CAR_KEY).agg(F.min("lap_time_seconds").alias("car_best"))
    )
    race_bests = best_laps.groupBy(*SESSION_KEY).agg(
        F.min("car_best").alias("race_best")
    )
    cars = (
        deduplicate_roster(drivers)
        .filter(all_not_null(CAR_KEY))
        .join(best_laps, CAR_KEY, "left")
        .join(podiums, CAR_KEY, "left")
    )
    entries = materialize(
        lookup_join(
            cars,
            races(sessions).join(race_bests, SESSION_KEY, "left"),
            SESSION_KEY,
            "inner",
        ).select(
            *CAR_KEY,
            "year",
            "start",
            "podium",
            col("driver_name").alias("driver"),
            col("team_name").alias("team"),
            (col("car_best") / col("race_best")).alias("pace"),
        )
    )

    aggregations: dict[str, Column] = {
        "starts": count("*"),
        "labelled": count("podium"),
        "podiums": count_if(col("podium") == 1),
        "pace_sum": F.sum("pace"),
        "pace_count": count("pace"),
    }
    # Aggregate races with the same start time together to prevent data leakage between them.
    totals_by_start = (
        entries.unpivot(["start", "podium", "pace"], ["driver", "team"], "role", "name")
        .filter(all_not_null(["name", "start"]))
        .groupBy("role", "name", "start")
        .agg(*(expr.alias(f"new_{name}") for name, expr in aggregations.items()))
    )
    history = with_running_columns(
        totals_by_start,
        ["role", "name"],
        ["start"],
        **{name: sum_before(col(f"new_{name}")) for name in aggregations},
    )

    form = entries
    for role in ("driver", "team"):
        role_history = history.filter(col("role") == role).select(
            col("name").alias(role),
            "start",
            *(col(name).alias(f"{role}_{name}") for name in aggregations),
        )
        form = lookup_join(form, role_history, [role, "start"]).fillna(
            0, [f"{role}_{name}" for name in aggregations]
        )
    return form.withColumn(
        "driver_pace", try_divide("driver_pace_sum", "driver_pace_count")
    )


@work_scope()
def podium_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table for podium prediction: driver and team form before each race with a known start time."""
    data = DataFolder(spark, data_dir)
    form = build_pre_race_form(data.sessions, data.drivers, data.laps, data.podiums)
    features = form.filter(all_not_null(["start"])).select(*_STORED_FEATURES)
    return Namespace.scratch(spark).store("podium_features", features)
