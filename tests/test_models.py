"""Model tests that compare with single-node dense solutions and check accuracy on held-out seasons."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, when

from lapwright.models import next_lap, podium
from lapwright.models.clusters import FEATURES, circuit_clusters, with_clusters
from lapwright.models.effects import driver_team_effects
from lapwright.models.strengths import driver_strength_ratings
from lapwright.operators.rows import create_literal_df
from lapwright.schemas import CAR_KEY, DOUBLE, LAP_KEY, STRING, columns
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from tests.builders import entry, lap, race, table, write_folder
from tests.compare import run_reference_sql, sorted_tuples

FOLDERS = ["sample_dir", "unruly_dir"]


def reference_df(query_name: str, folder: str) -> pd.DataFrame:
    return run_reference_sql(query_name, folder).to_pandas()


@pytest.fixture(scope="module")
def one_big_team_dir(tmp_path_factory):
    """A race with 150 teammates, many tied lap times and a third of the cars sharing one driver name."""
    rng = np.random.default_rng(2)
    names = [f"Driver {0 if car % 3 == 0 else rng.integers(40)}" for car in range(150)]
    return write_folder(
        tmp_path_factory.mktemp("one_big_team"),
        raw_sessions=[race(1)],
        raw_drivers=[entry(1, car, name, "Red") for car, name in enumerate(names)],
        raw_laps=[lap(1, car, 1, 90.0 + rng.integers(30)) for car in range(150)],
    )


@pytest.mark.parametrize("folder", [*FOLDERS, "one_big_team_dir"])
def test_strength_ratings_match_newton_solution(request, spark, folder):
    folder = request.getfixturevalue(folder)
    duels = reference_df("teammate_duels", folder).query("gap != 0")
    names = np.array(sorted({*duels.driver_a, *duels.driver_b}), object)
    design = (duels.driver_a.values[:, None] == names) * 1.0 - (
        duels.driver_b.values[:, None] == names
    )
    outcomes = design * np.where(duels.gap < 0, 1, -1)[:, None]
    ratings = np.zeros(len(names))
    for _ in range(30):
        residuals = 1 / (1 + np.exp(outcomes @ ratings))
        hessian = (outcomes.T * residuals * (1 - residuals)) @ outcomes + 2 * np.eye(
            len(names)
        )
        ratings += np.linalg.solve(hessian, outcomes.T @ residuals - 2 * ratings)

    actual = (
        driver_strength_ratings(spark, folder).toPandas().sort_values("driver_name")
    )
    assert list(actual.driver_name) == list(names)
    assert list(actual.duels) == list((outcomes != 0).sum(0))
    assert list(actual.wins) == list((outcomes > 0).sum(0))
    np.testing.assert_allclose(actual.strength, np.exp(ratings), rtol=0.0031)


@pytest.mark.parametrize("folder", FOLDERS)
def test_driver_team_effects_match_ridge_solution(request, spark, folder):
    folder = request.getfixturevalue(folder)
    cars = reference_df("pace_observations", folder)
    design = pd.get_dummies(
        cars[["driver_name", "team_name"]], prefix=["driver", "team"], dtype=float
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ cars.percent_slower
    )

    actual = (
        driver_team_effects(spark, folder)
        .toPandas()
        .sort_values(["entity_kind", "entity_name"])
    )
    assert list(actual.entity_kind + "_" + actual.entity_name) == list(design.columns)
    assert list(actual.observations) == list(design.sum())
    np.testing.assert_allclose(actual.pace_index, 100 + effects, rtol=0, atol=0.005)


def test_backtest_beats_constant_baseline_and_reports_correct_metrics(
    spark, namespace, sample_dir
):
    data = DataFolder(spark, sample_dir)
    inputs = podium.build_model_inputs(
        data.sessions, data.drivers, data.laps, data.podiums
    )
    first, *later = (
        podium.backtest(namespace, inputs, [2023, 2024, 2025])
        .orderBy("test_year")
        .collect()
    )
    assert (
        first.train_rows,
        first.baseline_brier,
        first.model_brier,
        first.model_auc,
    ) == (0, None, None, None)

    labels = data.podiums.toPandas().merge(reference_df("races", sample_dir))
    predictions = namespace.table("podium_backtest_predictions").toPandas()
    for metrics in later:
        train = labels[labels.year < metrics.test_year]
        test = predictions[predictions.test_year == metrics.test_year]
        y_prob = test.podium_probability.values
        y = test.podium.values
        assert (metrics.train_rows, metrics.test_rows) == (
            len(train),
            (labels.year == metrics.test_year).sum(),
        )
        assert metrics.baseline_brier == pytest.approx(
            np.mean((train.podium.mean() - y) ** 2)
        )
        assert metrics.model_brier == pytest.approx(np.mean((y_prob - y) ** 2))
        assert metrics.model_auc == pytest.approx(
            np.mean(np.sign(y_prob[y == 1, None] - y_prob[y == 0]) + 1) / 2
        )
        assert metrics.model_brier < metrics.baseline_brier
        assert metrics.model_auc > 0.75


def test_podium_prediction_has_no_leakage_from_target_or_later_races(
    spark, namespace, sample_dir
):
    data = DataFolder(spark, sample_dir)
    races = reference_df("races", sample_dir).sort_values("start")
    altered_keys = races[
        races.start >= datetime(2025, 7, 1, tzinfo=timezone.utc)
    ].session_key.tolist()
    is_altered = col("session_key").isin(altered_keys)
    duration = col("lap_duration")
    altered_laps = data.laps.withColumn(
        "lap_duration", when(is_altered, 50 + col("driver_number")).otherwise(duration)
    )
    altered_podiums = data.podiums.withColumn(
        "podium", when(is_altered, 1 - col("podium")).otherwise(col("podium"))
    )

    def predict_podiums(target_namespace, laps, podiums):
        inputs = podium.build_model_inputs(data.sessions, data.drivers, laps, podiums)
        return (
            podium.train_and_predict(target_namespace, inputs, 2025)
            .toPandas()
            .set_index(CAR_KEY)
            .sort_index()
        )

    original_predictions = predict_podiums(namespace, data.laps, data.podiums)
    altered_predictions = predict_podiums(
        Namespace.scratch(spark), altered_laps, altered_podiums
    )
    assert original_predictions.loc[altered_keys[0]].equals(
        altered_predictions.loc[altered_keys[0]]
    )
    assert not original_predictions.equals(altered_predictions)

    metadata = namespace.table("podium_model").first()
    assert LogisticRegressionModel.load(metadata.model_path).numFeatures == len(
        json.loads(metadata.settings)["features"]
    )
    assert metadata.model_brier < metadata.baseline_brier


def test_unknown_cars_get_default_probability_without_training_data(spark, tmp_path):
    drivers = [
        entry(1, 7, None, None),
        entry(1, 8, "A", "Red"),
        entry(1, 8, "A", None),
        entry(1, None, "B", "Red"),
    ]
    folder = write_folder(
        tmp_path,
        raw_sessions=[race(1, year=2025, date_start="TBC")],
        raw_drivers=drivers,
    )
    assert sorted_tuples(podium.podium_prediction(spark, folder)) == [
        (1, 7, 0.1875),
        (1, 8, 0.1875),
    ]


def test_podium_probabilities_sum_to_three_regardless_of_grid_size(spark, tmp_path):
    grid_sizes = {**dict.fromkeys(range(1, 9), 10), 9: 12, 10: 600}
    sessions = [
        race(key, year=2025 if key > 8 else 2024, date_start=f"2024-01-{key:02}")
        for key in grid_sizes
    ]
    drivers = [
        entry(key, car, f"Driver {car}", f"Team {car // 2}")
        for key in grid_sizes
        for car in range(grid_sizes[key])
    ]
    labels = [
        dict(session_key=key, driver_number=car, podium=int(car < 3))
        for key in range(9)
        for car in range(10)
    ]
    folder = write_folder(
        tmp_path, raw_sessions=sessions, raw_drivers=drivers, podium_labels=labels
    )
    probabilities = (
        podium.podium_prediction(spark, folder)
        .toPandas()
        .set_index(CAR_KEY)
        .podium_probability
    )
    assert probabilities.groupby("session_key").sum().tolist() == pytest.approx(
        [3, 3], abs=0.01
    )
    assert probabilities[10, 0] > probabilities[10, 599] > probabilities[10, 9]


def test_next_lap_prediction_beats_previous_lap_baseline(spark, sample_dir):
    actual = (
        next_lap.next_lap_prediction(spark, sample_dir).toPandas().sort_values(LAP_KEY)
    )
    latest_season_races = reference_df("races", sample_dir).query("year == 2025")
    laps = reference_df("kept_laps", sample_dir).merge(latest_season_races)[
        [*LAP_KEY, "lap_time_seconds"]
    ]
    expected = laps.merge(
        laps.assign(lap_number=laps.lap_number + 1), on=LAP_KEY
    ).sort_values(LAP_KEY)
    np.testing.assert_array_equal(actual.drop(columns="predicted_sec"), expected)

    def clipped_mae(predicted):
        return (predicted - actual.lap_time_seconds).abs().clip(upper=30).mean()

    assert (actual.predicted_sec > 0).all()
    assert clipped_mae(actual.predicted_sec) < 0.7 * clipped_mae(
        actual.previous_lap_sec
    )


def test_lap_features_use_only_prior_data(spark):
    def build_sixth_lap_features(future_duration, pit_lap):
        laps = [lap(1, 1, n, 90 + n) for n in range(1, 6)]
        laps += [
            lap(1, 1, n, future_duration, is_pit_out_lap=n == pit_lap) for n in (6, 7)
        ]
        stops = [{"session_key": 1, "driver_number": 1, "lap_number": pit_lap}]
        examples = next_lap.build_lap_examples(
            table(spark, "raw_laps", laps), table(spark, "raw_pit_stops", stops)
        )
        (row,) = examples.where("lap_number = 6").drop("lap_time_seconds").collect()
        return row

    assert build_sixth_lap_features(50, 6) == build_sixth_lap_features(500, 7)


def test_circuit_clusters_converge_deterministically_with_low_inertia(
    spark, sample_dir
):
    actual, rerun = (
        circuit_clusters(spark, sample_dir).toPandas().set_index("circuit").sort_index()
        for _ in range(2)
    )
    races = reference_df("races", sample_dir)
    laps = reference_df("timed_laps", sample_dir).merge(races).groupby("circuit")
    air_temp = (
        pd.read_parquet(f"{sample_dir}/raw_weather.parquet")
        .merge(races)
        .groupby("circuit")
        .air_temperature.mean()
    )
    expected = pd.concat(
        [laps.lap_time_seconds.median(), laps.trap_speed.mean(), air_temp],
        axis=1,
        keys=FEATURES,
    ).dropna()
    pd.testing.assert_frame_equal(actual[FEATURES], expected.sort_index())

    points = (expected - expected.mean()) / expected.std(ddof=0)
    centroids = points.groupby(actual.cluster_id).mean()
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(squared_distances.argmin(1)) == list(actual.cluster_id[points.index])
    assert squared_distances.min(1).sum() < 0.2 * points.size
    assert actual.equals(rerun)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 1, 1], [0, 0, 0]), ([1, 1.001, 1.002, 500, 500], [0, 1, 2, 3, 3])],
)
def test_distinct_points_get_separate_clusters_when_k_is_large_enough(
    spark, values, expected
):
    points = [(str(index), value, 0.1) for index, value in enumerate(values)]
    df = create_literal_df(spark, points, columns(name=STRING, x=DOUBLE, flat=DOUBLE))
    assert [
        row[-1] for row in sorted_tuples(with_clusters(df, "name", ["x", "flat"], 4))
    ] == expected
