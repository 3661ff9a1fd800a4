"""Bradley-Terry strengths from pairwise teammate comparisons (duels), which control for the car.

There is one parameter per driver and their number grows with the data, so the parameters are stored
as rows and joined to the cars rather than collected into a vector on one machine.

Duels are never enumerated, as their number is quadratic in team size. Actual results are derived
from each car's rank within its team, and expected results from a histogram of the team's ratings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, floor, lit, shiftright, tanh

from lapwright.analysis.drivers import compute_team_car_pace
from lapwright.operators.joins import lookup_join
from lapwright.operators.minimise import minimise
from lapwright.operators.rows import alias_columns, union_all
from lapwright.schemas import SESSION_TEAM_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder

_POOL_KEY = [*SESSION_TEAM_KEY, "pace"]
# Teammates whose log strengths share a bin of this width are summarised by their mean and sum of squared
# deviations (`scatter`). The approximation error in a duel's win probability is below 1e-8.
_RATING_BIN_WIDTH = 1 / 64


def rate_drivers(cars: DataFrame, accuracy: float = 0.003) -> DataFrame:
    """Return each driver's decided duels, wins and strength from the output of `compute_team_car_pace`.

    The log strengths maximise the log-likelihood of the results minus the sum of their squares. This
    L2 penalty keeps an unbeaten driver's strength finite. It also makes the Hessian diagonally dominant
    by 2, so no log strength is further from the optimum than half the largest gradient. Strengths are
    solved to within a relative error of `accuracy`.
    """
    pools = materialize(_build_comparison_pools(_rank_within_team(cars)))
    driver_totals = (
        pools.groupBy("id")
        .agg(
            (F.sum("wins") + F.sum("losses")).alias("duels"),
            F.sum("wins").alias("wins"),
        )
        .filter(col("duels") > 0)
    )
    ratings = minimise(
        driver_totals, _make_derivatives_fn(pools), tolerance=2 * accuracy
    )
    return driver_totals.join(ratings, "id").select(
        col("id").alias("driver_name"), "duels", "wins", exp("x").alias("strength")
    )


def _rank_within_team(cars: DataFrame) -> DataFrame:
    """Count each driver's `cars` per pace, and the team's cars that were `faster`, tied (`level`) and `slower`."""
    by_pace = cars.groupBy(*SESSION_TEAM_KEY, "pace", col("driver_name").alias("id"))
    driver_counts = materialize(by_pace.agg(count("*").alias("cars")))
    # Each window partition holds a team's distinct paces, so its size is bounded by the timing resolution.
    pace_counts = driver_counts.groupBy(*SESSION_TEAM_KEY, "pace").agg(
        F.sum("cars").alias("level")
    )
    team_window = Window.partitionBy(*SESSION_TEAM_KEY)
    tied_count = col("level")
    running_count = F.sum(tied_count).over(team_window.orderBy("pace"))
    ranks = pace_counts.withColumns(
        {
            "faster": running_count - tied_count,
            "slower": F.sum(tied_count).over(team_window) - running_count,
        }
    )
    return lookup_join(driver_counts, ranks, [*SESSION_TEAM_KEY, "pace"]).filter(
        col("faster") + col("slower") > 0
    )


def _build_comparison_pools(ranked: DataFrame) -> DataFrame:
    """Build the opponent pools for a driver's `cars`: the whole team (`sign` 1) minus tied cars (`sign` -1).

    The team row holds the driver's `wins` and `losses`, excluding duels between cars with the same driver name.
    """
    car_count = col("cars")
    self_comparisons = shiftright(
        F.sum(car_count) * F.sum(car_count) - F.sum(car_count * car_count), 1
    )
    team_pools = ranked.groupBy(*SESSION_TEAM_KEY, "id").agg(
        F.sum(car_count).alias("cars"),
        lit(1).alias("sign"),
        (F.sum(car_count * col("slower")) - self_comparisons).alias("wins"),
        (F.sum(car_count * col("faster")) - self_comparisons).alias("losses"),
    )
    tie_pools = ranked.filter(col("level") > car_count).select(
        *_POOL_KEY, "id", car_count, lit(-1).alias("sign")
    )
    return union_all([team_pools, tie_pools]).fillna(0, ["wins", "losses"])


def _make_derivatives_fn(pools: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes the objective's derivatives from expected minus actual net wins.

    Net wins are wins minus losses. A self-comparison contributes 0, so a car need not be excluded from its pool.
    """
    car_count = col("cars")
    rating = col("x")
    rival_count = col("rivals")
    bin_size = F.sum(car_count)
    rating_sum = F.sum(car_count * rating)
    squared_deviations = (
        F.sum(car_count * rating * rating) - rating_sum * rating_sum / bin_size
    )
    rating_bin = floor(rating / _RATING_BIN_WIDTH)
    bin_aggregates = alias_columns(
        {
            "rivals": bin_size,
            "centre": rating_sum / bin_size,
            "scatter": squared_deviations,
        }
    )

    # Expected net wins against a bin's rivals, from a second-order Taylor expansion about their mean rating.
    net_win_rate = tanh((rating - col("centre")) / 2)
    variance = (1 - net_win_rate * net_win_rate) / 4
    weight = col("sign") * car_count
    expected_net_wins = (
        weight * net_win_rate * (rival_count - col("scatter") * variance)
    )
    # Apply per-pool terms only in the driver's own bin to avoid double counting.
    is_own_bin = (rating_bin == col("bin")).cast("int")
    actual_net_wins = is_own_bin * (col("wins") - col("losses"))
    gradient = F.sum(expected_net_wins - actual_net_wins) / 2 + 2 * F.max(rating)
    curvature = F.sum(weight * (rival_count - is_own_bin * car_count) * variance) + 2

    def compute_derivatives(ratings: DataFrame) -> DataFrame:
        rated_pools = lookup_join(pools, ratings, ["id"], "inner")
        bins = rated_pools.groupBy(*_POOL_KEY, rating_bin.alias("bin")).agg(
            *bin_aggregates
        )
        comparisons = lookup_join(
            rated_pools, bins, _POOL_KEY, "inner", nulls_match=True
        )
        return comparisons.groupBy("id").agg(
            gradient.alias("gradient"), curvature.alias("curvature")
        )

    return compute_derivatives


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by their duels with teammates, giving more credit for beating a stronger teammate."""
    data = DataFolder(spark, data_dir)
    return rate_drivers(compute_team_car_pace(data.laps, data.sessions, data.drivers))
