"""Decomposition of race pace into driver and team effects using ridge regression.

There is one parameter per driver and per team, so the parameters are kept in DataFrames. Given the team effects,
each driver's optimal effect is a shrunken mean, so only the team effects need iterative optimisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapwright.operators.joins import lookup_join
from lapwright.operators.minimise import minimise
from lapwright.operators.rows import all_not_null, alias_columns
from lapwright.schemas import DRIVER_TEAM_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.timing import race_pace, with_roster


def fit_pace_effects(
    observations: DataFrame, penalty: float = 5.0, tolerance: float = 0.005
) -> DataFrame:
    """Fit driver and team effects on `percent_slower` and return them as pace indices with a baseline of 100.

    The team equations are diagonally dominant by `penalty`, so a gradient below `penalty` times
    `tolerance` guarantees that every effect is within `tolerance` of the optimum.
    """
    driver_team_stats = materialize(
        observations.groupBy(*DRIVER_TEAM_KEY).agg(
            F.count("*").alias("count"), F.sum("percent_slower").alias("total")
        )
    )
    count = col("count")
    total = col("total")
    team_effect = col("team")
    n_observations = F.sum(count).alias("observations")
    penalised_count = F.sum(count) + penalty
    driver_effect = (F.sum(total - count * team_effect) / penalised_count).alias(
        "effect"
    )
    error = count * (team_effect + col("effect")) - total
    derivatives = alias_columns(
        {
            "gradient": F.sum(error) + penalty * F.max(team_effect),
            "curvature": penalised_count,
        }
    )

    def join_team_effects(effects: DataFrame) -> DataFrame:
        return lookup_join(
            driver_team_stats, effects.toDF("team_name", "team"), ["team_name"]
        )

    def solve_driver_effects(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy("driver_name").agg(n_observations, driver_effect)

    def compute_derivatives(effects: DataFrame) -> DataFrame:
        joined_df = join_team_effects(effects)
        fitted_df = lookup_join(
            joined_df, solve_driver_effects(joined_df), ["driver_name"]
        )
        return fitted_df.groupBy(col("team_name").alias("id")).agg(*derivatives)

    teams = driver_team_stats.groupBy(col("team_name").alias("id")).agg(n_observations)
    optimal_team_effects = minimise(
        teams, compute_derivatives, tolerance=penalty * tolerance
    )
    drivers = _to_pace_index(
        "driver",
        "driver_name",
        solve_driver_effects(join_team_effects(optimal_team_effects)),
    )
    return drivers.unionByName(
        _to_pace_index(
            "team", "id", teams.join(optimal_team_effects.toDF("id", "effect"), "id")
        )
    )


def _to_pace_index(entity_kind: str, name_col: str, effects: DataFrame) -> DataFrame:
    pace_index = (100 + col("effect")).alias("pace_index")
    return effects.select(
        lit(entity_kind).alias("entity_kind"),
        col(name_col).alias("entity_name"),
        "observations",
        pace_index,
    )


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's and each team's effect on race pace. An index below 100 means faster."""
    data = DataFolder(spark, data_dir)
    car_pace = with_roster(
        race_pace(data.laps, data.sessions), data.drivers, *DRIVER_TEAM_KEY
    ).filter(all_not_null(DRIVER_TEAM_KEY))
    return fit_pace_effects(
        car_pace.withColumn("percent_slower", 100 * (col("ratio") - 1))
    )
