"""Forecast a car's next lap time from its earlier laps in the race.

Lap times switch between a few regimes: racing, leaving the pits, following a safety car. Within a
regime the median minimises absolute error, so the model is a lookup table that stores, for each
situation, the best baseline (`anchor`) and the median ratio of the next lap to it. Medians are robust
to outliers such as half-hour red-flag laps, and fitting is a single exact aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    lag,
    lit,
    signum,
    sort_array,
    when,
)

from lapwright.functions.numbers import round_half_up
from lapwright.operators.quantiles import exact_percentiles
from lapwright.operators.rows import first_per_key
from lapwright.operators.running import with_lookback_columns
from lapwright.schemas import CAR_KEY, LAP_KEY
from lapwright.session import materialize
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.timing import (
    get_latest_laps,
    filter_to_races,
    previous_lap_value,
    pit_stop_lap_keys,
    timed,
)

# Three flags, a run of 0 to 3 slow laps and a pace shift of -1 to 1: at most 96 situations.
SITUATION_FEATURES = ["was_first", "came_in", "went_out", "slow_run", "shift"]
BASELINE_FEATURES = ["previous_lap_sec", "racing_pace"]

LOOKBACK_LAPS = 8
# A lap slower than this multiple of the car's pace was not run at racing speed.
_SLOW_LAP_RATIO = 1.2
# A larger relative deviation from the car's pace is a real shift rather than noise, e.g. rain starting or stopping.
_PACE_SHIFT_THRESHOLD = 0.03
# Pseudo-count of laps equal to their baseline. Shrinks the ratio towards 1 for situations with few examples.
_PRIOR_LAPS = 2


def _quantile(lap_times: Column, fraction: float) -> Column:
    return get(
        sort_array(lap_times), floor((array_size(lap_times) - 1) * fraction).cast("int")
    )


def build_lap_examples(
    laps: DataFrame, pit_stops: DataFrame, look_back: int = LOOKBACK_LAPS
) -> DataFrame:
    """Build an example per valid lap that follows another, using only the prior `look_back` laps and stops as features."""
    lap_number = col("lap_number")
    lap_time = col("lap_time_seconds")
    has_pit_stop = col("stopped").isNotNull()
    is_out_lap = col("is_pit_out_lap").eqNullSafe(True)
    flying_lap_time = when((lap_number > 1) & ~has_pit_stop & ~is_out_lap, lap_time)

    def build_lag_columns(lap_window: WindowSpec) -> dict[str, Column]:
        recent_times = (
            lag(flying_lap_time, offset + 1).over(lap_window)
            for offset in range(look_back)
        )
        return {
            "previous_lap_sec": previous_lap_value(lap_time, lap_window),
            "second_last": lag(lap_time, 2).over(lap_window),
            "third_last": lag(lap_time, 3).over(lap_window),
            "came_in": lag(has_pit_stop).over(lap_window),
            "went_out": lag(is_out_lap).over(lap_window),
            "recent": array_compact(array(*recent_times)),
        }

    valid_laps = timed(get_latest_laps(laps)).join(
        pit_stop_lap_keys(pit_stops).withColumn("stopped", lit(True)), LAP_KEY, "left"
    )
    lagged = with_lookback_columns(
        valid_laps, CAR_KEY, "lap_number", max(look_back, 3), build_lag_columns
    ).filter("previous_lap_sec IS NOT NULL")

    previous_time = col("previous_lap_sec")
    pace = col("racing_pace")
    racing_times = F.slice(
        F.filter("recent", lambda lap: lap <= _SLOW_LAP_RATIO * col("quick")), 1, 3
    )
    with_pace = lagged.withColumn("quick", _quantile(col("recent"), 0.25)).withColumn(
        "racing_pace", coalesce(_quantile(racing_times, 0.5), previous_time)
    )
    is_slow = [
        col(name) > _SLOW_LAP_RATIO * pace
        for name in ("previous_lap_sec", "second_last", "third_last")
    ]
    situation_columns = {
        "was_first": lap_number == 2,
        "slow_run": when(is_slow[0] & is_slow[1] & is_slow[2], 3)
        .when(is_slow[0] & is_slow[1], 2)
        .when(is_slow[0], 1)
        .otherwise(0),
        "shift": when(
            F.abs(previous_time / pace - 1) > _PACE_SHIFT_THRESHOLD,
            signum(previous_time - pace).cast("int"),
        ).otherwise(0),
    }
    return with_pace.withColumns(situation_columns).select(
        *LAP_KEY, lap_time, *BASELINE_FEATURES, *SITUATION_FEATURES
    )


def fit(examples: DataFrame) -> DataFrame:
    """Return, per situation, the baseline whose ratio to the next lap varies least and its shrunken median ratio."""
    candidates = examples.unpivot(
        [*SITUATION_FEATURES, "lap_time_seconds"],
        BASELINE_FEATURES,
        "anchor",
        "anchor_sec",
    )
    ratio = round_half_up(col("lap_time_seconds") / col("anchor_sec"), 4)
    quartiles = exact_percentiles(
        candidates,
        [*SITUATION_FEATURES, "anchor"],
        ratio,
        low=0.25,
        factor=0.5,
        high=0.75,
    )
    relative_iqr = (col("high") - col("low")) / col("factor")
    best_baselines = first_per_key(
        quartiles.filter(col("factor") > 0),
        SITUATION_FEATURES,
        [relative_iqr, col("anchor")],
    )
    shrinkage_weight = col("counted") / (col("counted") + _PRIOR_LAPS)
    return best_baselines.select(
        *SITUATION_FEATURES, "anchor", F.pow("factor", shrinkage_weight).alias("factor")
    )


def forecast(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `predicted_sec`, falling back to the car's racing pace for situations not seen in training."""
    baseline = when(
        col("anchor") == "previous_lap_sec", col("previous_lap_sec")
    ).otherwise(col("racing_pace"))
    prediction = (baseline * coalesce("factor", lit(1.0))).alias("predicted_sec")
    # Safe to broadcast: the model has one row per situation regardless of the training set's size.
    return examples.join(broadcast(model), SITUATION_FEATURES, "left").select(
        *LAP_KEY, "lap_time_seconds", "previous_lap_sec", prediction
    )


def next_lap_prediction(
    spark: SparkSession,
    data_dir: str,
    season: int = 2025,
    look_back: int = LOOKBACK_LAPS,
) -> DataFrame:
    """Fit and store a model on earlier seasons, then forecast every race lap of `season`."""
    data = DataFolder(spark, data_dir)
    examples = materialize(
        filter_to_races(
            build_lap_examples(data.laps, data.pit_stops, look_back),
            data.sessions,
            "year",
        )
    )
    fitted = fit(examples.filter(col("year") < season)).withColumn(
        "look_back", lit(look_back)
    )
    model = Namespace.scratch(spark).store("next_lap_model", fitted)
    return forecast(model, examples.filter(col("year") == season))
