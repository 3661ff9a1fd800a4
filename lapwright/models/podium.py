"""Predict podium probability with a logistic regression on form relative to the rest of the field."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    least,
    lit,
    log,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from lapwright.functions.numbers import round_half_up
from lapwright.models.form import build_pre_race_form
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import create_literal_df, union_all
from lapwright.schemas import BIGINT, CAR_KEY, DOUBLE, INT, SESSION_KEY, STRING, columns
from lapwright.session import materialize, run_concurrently, work_scope
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.timing import filter_to_races

# Every feature is 0 for an average car in a typical field. Missing values are also imputed as 0.
FEATURES = ["driver_edge", "team_edge", "pace_edge", "field_odds"]
SOLVER_PARAMS = {"maxIter": 100, "tol": 1e-6}
# The ridge penalty has the weight of this many examples, so it only matters for small training sets.
PENALTY = 3.0

# Pseudo-count of races at the base podium rate. Smoothing limits the influence of a single result.
_PRIOR_RACES = 2.0
_PODIUM_PLACES, _USUAL_FIELD = 3, 16
# Default cap on the ratio of a driver's best lap to the race's best. Higher ratios are attributed to early retirement.
MAX_PACE_RATIO = 1.07
# Enough bisection steps to find a race's log-odds shift to within 1e-7, for margins in the range below.
_SHIFT_STEPS, _MARGIN_RANGE = 30, 64.0


class EvaluationMetrics(NamedTuple):
    """Model metrics on labelled rows, compared with a baseline that always predicts the training podium rate."""

    train_rows: int
    test_rows: int
    baseline_brier: float | None
    model_brier: float | None
    model_auc: float | None


_METRICS_SCHEMA = columns(
    train_rows=BIGINT,
    test_rows=BIGINT,
    baseline_brier=DOUBLE,
    model_brier=DOUBLE,
    model_auc=DOUBLE,
)


def build_model_inputs(
    sessions: DataFrame,
    drivers: DataFrame,
    laps: DataFrame,
    podiums: DataFrame,
    worst_pace: float = MAX_PACE_RATIO,
) -> DataFrame:
    """Return the features, year and label of every car that is on a race's roster or has a label.

    The field is derived from the roster only, so a race's own labels cannot leak into its features.
    Driver pace is capped at `worst_pace`, which is recorded in column metadata and stored with each model.
    """

    def smoothed_log_odds(entity: str) -> Column:
        prior_podiums = _PRIOR_RACES * _PODIUM_PLACES / _USUAL_FIELD
        rate = (col(f"{entity}_podiums") + prior_podiums) / (
            col(f"{entity}_labelled") + _PRIOR_RACES
        )
        return log(rate / (1 - rate))

    pace = col("driver_pace")
    pace_count = col("driver_pace_count")
    form = materialize(
        build_pre_race_form(sessions, drivers, laps, podiums).select(
            *CAR_KEY,
            smoothed_log_odds("driver").alias("driver"),
            smoothed_log_odds("team").alias("team"),
            when(pace.isNotNull(), least(pace, lit(worst_pace))).alias("pace"),
            (pace_count / (pace_count + _PRIOR_RACES)).alias("trust"),
        )
    )
    field_stats = form.groupBy(*SESSION_KEY).agg(
        count("*").alias("cars"),
        *(avg(name).alias(f"field_{name}") for name in ("driver", "team", "pace")),
    )
    features = {
        "driver_edge": col("driver") - col("field_driver"),
        "team_edge": col("team") - col("field_team"),
        "pace_edge": 100 * (col("field_pace") - col("pace")) * col("trust"),
        "field_odds": log(_USUAL_FIELD / col("cars")),
    }
    # Round off floating-point noise from summation order, which standardisation could amplify in a constant feature.
    rounded_features = [
        round_half_up(features[name], 6).alias(name) for name in FEATURES
    ]
    roster_features = lookup_join(form, field_stats, SESSION_KEY).select(
        *CAR_KEY, lit(True).alias("on_roster"), *rounded_features
    )
    inputs = materialize(
        filter_to_races(
            roster_features.join(podiums, CAR_KEY, "full"), sessions, "year"
        )
    )
    return inputs.withMetadata("pace_edge", {"worst_pace": worst_pace})


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit on labelled inputs. Two pseudo-observations weighted by the base rate allow empty or single-class data."""
    base_rate = _PODIUM_PLACES / _USUAL_FIELD
    prior_df = create_literal_df(
        examples.sparkSession,
        [(1, base_rate), (0, 1 - base_rate)],
        columns(podium=INT, weight=DOUBLE),
    )
    train_df = union_all([examples.withColumn("weight", lit(1.0)), prior_df])
    reg_param = PENALTY / (examples.count() + 1)
    regression = LogisticRegression(
        labelCol="podium", weightCol="weight", regParam=reg_param, **SOLVER_PARAMS
    )
    return regression.fit(
        train_df.withColumn("features", array_to_vector(array(*_impute_features())))
    )


def predict(model: LogisticRegressionModel, inputs: DataFrame) -> DataFrame:
    """Return each car's label and `podium_probability`, rounded so that reruns are reproducible.

    The model is applied as a column expression, which avoids vectors and stays in generated code. Each race's log
    odds are then shifted by a constant so its roster's probabilities sum to the podium places, for any field size.
    """
    margin = sum(
        (
            weight * value
            for weight, value in zip(model.coefficients.tolist(), _impute_features())
        ),
        model.intercept,
    )
    scored = inputs.withColumn("margin", margin)
    shifted_margin = col("margin") + coalesce("shift", lit(0.0))
    probability = round_half_up(1 / (1 + exp(-shifted_margin)), 6).alias(
        "podium_probability"
    )
    return lookup_join(
        scored, _solve_race_shifts(scored.filter("on_roster")), SESSION_KEY
    ).select(*CAR_KEY, probability, "podium")


def _solve_race_shifts(scored: DataFrame) -> DataFrame:
    """Solve for each race's `shift` by bisection over a histogram of its margins.

    A roster with no more cars than podium places is incomplete and is not shifted.
    """
    margin_counts = scored.groupBy(
        *SESSION_KEY, round_half_up(col("margin"), 3).alias("level")
    ).count()
    histograms = margin_counts.groupBy(*SESSION_KEY).agg(
        F.sum("count").alias("cars"),
        sort_array(collect_list(struct("level", "count"))).alias("levels"),
    )

    def refine_shift(shift: Column, step: Column) -> Column:
        expected_podiums = aggregate(
            "levels",
            lit(0.0),
            lambda acc, bucket: acc
            + bucket["count"] / (1 + exp(-bucket["level"] - shift)),
        )
        return shift + signum(
            _PODIUM_PLACES - expected_podiums
        ) * _MARGIN_RANGE / F.pow(2, step)

    shift = aggregate(sequence(lit(1), lit(_SHIFT_STEPS)), lit(0.0), refine_shift)
    return histograms.filter(col("cars") > _PODIUM_PLACES).select(
        *SESSION_KEY, shift.alias("shift")
    )


def score(train_df: DataFrame, predictions: DataFrame) -> EvaluationMetrics:
    """Evaluate the labelled predictions. The scores are None if the training or test set is empty."""
    train_rows, train_rate = train_df.agg(count("*"), avg("podium")).first()
    labelled = predictions.filter(col("podium").isNotNull())
    error = col("podium_probability") - col("podium")
    test_rows, test_rate, model_brier = labelled.agg(
        count("*"), avg("podium"), avg(error * error)
    ).first()
    if not train_rows or not test_rows:
        return EvaluationMetrics(train_rows, test_rows, None, None, None)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="podium_probability", labelCol="podium", numBins=0
    )
    baseline_brier = test_rate * (1 - train_rate) ** 2 + (1 - test_rate) * train_rate**2
    return EvaluationMetrics(
        train_rows,
        test_rows,
        baseline_brier,
        model_brier,
        evaluator.evaluate(labelled) if 0 < test_rate < 1 else None,
    )


@work_scope()
def train_and_predict(
    namespace: Namespace, inputs: DataFrame, season: int
) -> DataFrame:
    """Fit on the seasons before `season`, store the model, and write that season's predictions.

    `podium_model` holds the model's path, settings and metrics. Previously saved models are not deleted.
    """
    train_df = _get_training_examples(inputs, season)
    path = namespace.path(f"_models/podium-{uuid.uuid4().hex}")
    fit(train_df).save(path)
    test_df = inputs.filter(col("on_roster") & (col("year") == season))
    predictions = materialize(predict(LogisticRegressionModel.load(path), test_df))
    model_metadata = [
        (path, season, _serialize_settings(inputs), *score(train_df, predictions))
    ]
    schema = columns(
        *columns(model_path=STRING, test_year=BIGINT, settings=STRING), *_METRICS_SCHEMA
    )
    namespace.replace(
        "podium_model", create_literal_df(namespace.spark, model_metadata, schema)
    )
    return namespace.store("podium_predictions", predictions.drop("podium"))


@work_scope()
def backtest(
    namespace: Namespace, inputs: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    """Evaluate each season with a model trained on earlier seasons, and store the predictions and metrics."""

    def evaluate_season(season: int) -> tuple[DataFrame, tuple]:
        train_df = _get_training_examples(inputs, season)
        all_predictions = predict(fit(train_df), inputs.filter(col("year") == season))
        predictions = materialize(all_predictions.filter(col("podium").isNotNull()))
        result = (season, *score(train_df, predictions), _serialize_settings(inputs))
        return predictions.withColumn("test_year", lit(season).cast(BIGINT)), result

    predictions, results = zip(
        *run_concurrently(
            namespace.spark, [partial(evaluate_season, season) for season in seasons]
        )
    )
    namespace.replace("podium_backtest_predictions", union_all(predictions))
    schema = columns(*columns(test_year=BIGINT), *_METRICS_SCHEMA, settings=STRING)
    return namespace.store(
        "podium_backtest", create_literal_df(namespace.spark, results, schema)
    ).drop("settings")


def _get_training_examples(inputs: DataFrame, season: int) -> DataFrame:
    return inputs.filter(col("podium").isNotNull() & (col("year") < season))


def _impute_features() -> list[Column]:
    return [coalesce(name, lit(0.0)) for name in FEATURES]


def _serialize_settings(inputs: DataFrame) -> str:
    settings = {
        "model": "logistic regression",
        "features": FEATURES,
        "penalty": PENALTY,
        **SOLVER_PARAMS,
    }
    return json.dumps(settings | inputs.schema["pace_edge"].metadata)


def _load_model_inputs(data: DataFolder) -> DataFrame:
    return build_model_inputs(data.sessions, data.drivers, data.laps, data.podiums)


def podium_prediction(
    spark: SparkSession, data_dir: str, season: int = 2025
) -> DataFrame:
    """Predict each car's pre-race podium probability for every race of a season, training on earlier seasons."""
    return train_and_predict(
        Namespace.scratch(spark),
        _load_model_inputs(DataFolder(spark, data_dir)),
        season,
    )


def podium_model_backtest(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = (2024, 2025)
) -> DataFrame:
    """Backtest the podium model on each held-out season against a constant baseline."""
    return backtest(
        Namespace.scratch(spark),
        _load_model_inputs(DataFolder(spark, data_dir)),
        seasons,
    )
