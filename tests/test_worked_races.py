"""Test jobs on small races against hand-calculated results."""

from __future__ import annotations

import pytest

from lapwright.jobs import discover_jobs
from tests.builders import at, entry, lap, race, write_folder
from tests.compare import sorted_tuples

# Car 2 starts a second behind car 1 and passes it on lap 2. Car 3 ties with car 2 on lap 1 and then retires.
TWO_CAR_LAPS = [
    lap(1, car, lap_number, duration, started_at=at(start))
    for car, lap_number, duration, start in [
        (1, 1, 90, 0),
        (2, 1, 90, 1),
        (3, 1, 89, 2),
        (1, 2, 92.5, 90),
        (2, 2, 89, 91),
    ]
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_folder(tmp_path, **tables)
    )


def stop(session, car, lap_number, duration=20) -> dict:
    return {
        "session_key": session,
        "driver_number": car,
        "lap_number": lap_number,
        "pit_duration": duration,
    }


def make_podium_labels(*podiums_by_car) -> list[dict]:
    return [
        {"session_key": session, "driver_number": car, "podium": podium}
        for car, podiums in enumerate(podiums_by_car, 1)
        for session, podium in enumerate(podiums, 1)
    ]


def test_race_classification(run):
    result_df = run(
        "race_classification", raw_laps=TWO_CAR_LAPS, raw_sessions=[race(1)]
    )
    actual = sorted_tuples(
        result_df, "position", "driver_number", "last_lap", "laps_behind", "gap_ms"
    )
    assert actual == [(1, 2, 2, 0, 0), (2, 1, 2, 0, 2500), (3, 3, 1, 1, None)]


def test_lap_positions(run):
    result_df = run(
        "lap_positions", raw_laps=TWO_CAR_LAPS, raw_sessions=[race(1)]
    ).drop("session_key")
    assert sorted_tuples(result_df) == [
        (1, 1, 1, 0, None, None),
        (1, 2, 2, 2500, 2500, -1),
        (2, 1, 2, 1000, 1000, None),
        (2, 2, 1, 0, None, 1),
        (3, 1, 3, 1000, 0, None),
    ]


def test_pit_stop_benchmark(run):
    # The race medians are 22 and 31, so Red's deltas from the median are -2, 0 and 1, and Blue's are 8 and -1.
    stops = [
        stop(1, 1, 1, 20),
        stop(1, 1, 2, 22),
        stop(1, 2, 1, 30),
        stop(2, 1, 1, 32),
        stop(2, 2, 1, 30),
    ]
    drivers = [
        entry(session, car, "Any", team)
        for session in (1, 2)
        for car, team in [(1, "Red"), (2, "Blue")]
    ]
    result_df = run(
        "pit_stop_benchmark",
        raw_pit_stops=stops,
        raw_drivers=drivers,
        raw_sessions=[race(1), race(2)],
    )
    assert sorted_tuples(result_df) == [
        ("Blue", 2024, 2, 30, 30, 3.5, 2),
        ("Red", 2024, 3, 22, 30, 0, 1),
    ]


def test_pit_time_loss(run):
    # The median lap time is 91. The stops cost 95 + 108 - 182 and 96 + 110 - 182, and the last stop has no out-lap.
    laps = [
        lap(1, 1, lap_number, duration)
        for lap_number, duration in enumerate([90, 95, 108, 90, 90, 96, 110, 91, 90], 1)
    ]
    stops = [stop(1, 1, 2), stop(1, 1, 2), stop(1, 1, 6), stop(1, 1, 9)]
    result_df = run(
        "pit_time_loss", raw_laps=laps, raw_pit_stops=stops, raw_sessions=[race(1)]
    )
    assert sorted_tuples(result_df) == [("Alpha", 2, 22.5)]


def test_weather_pace_correlation(run):
    # Mean-centred per circuit, the temperatures are -5, 5, -5, 5 and the lap times -1, 1, -3, 3. C has only one race.
    races = [
        (1, "A", 10, 90),
        (2, "A", 20, 92),
        (3, "B", 30, 70),
        (4, "B", 40, 76),
        (5, "C", 0, 200),
    ]
    result_df = run(
        "weather_pace_correlation",
        raw_sessions=[
            race(key, circuit_short_name=circuit) for key, circuit, _, _ in races
        ],
        raw_weather=[
            {"session_key": key, "air_temperature": air_temp, "humidity": 50}
            for key, _, air_temp, _ in races
        ],
        raw_laps=[lap(key, 1, 1, duration) for key, _, _, duration in races],
    )
    assert sorted_tuples(result_df) == [
        (
            "air_temperature",
            4,
            pytest.approx(40 / (100 * 20) ** 0.5),
            pytest.approx(0.4),
        ),
        ("humidity", 4, None, None),
        ("track_temperature", 0, None, None),
        ("wind_speed", 0, None, None),
    ]


def test_season_podium_standings(run):
    # In date order, the sessions are 1, 3, 4, 2.
    sessions = [
        race(key, date_start=f"2024-05-0{day}")
        for key, day in [(1, 1), (2, 9), (3, 2), (4, 3)]
    ]
    drivers = [
        entry(key, car, name, "Red")
        for key in range(1, 5)
        for car, name in enumerate(["Ada", "Bo", "Cy"], 1)
    ]
    podiums = make_podium_labels([1, 0, 1, 1], [1, 1, 0, 1], [0, 0])
    result_df = run(
        "season_podium_standings",
        raw_sessions=sessions,
        raw_drivers=drivers,
        podium_labels=podiums,
    )
    assert sorted_tuples(result_df) == [
        ("Ada", 2024, 4, 3, 3, 1),
        ("Bo", 2024, 4, 3, 2, 1),
        ("Cy", 2024, 2, 0, 0, 3),
    ]


def test_lap_arrival_delay(run):
    # Laps 2 and 3 arrive together, with lap 2 exactly ten minutes late. Lap 1 arrives twice on the next day.
    arrivals = [(1, 0, 50_000), (1, 0, 50_000), (2, 90, 690), (3, 180, 690)]
    laps = [
        lap(1, 1, lap_number, 90, started_at=at(start), received_at=at(arrival))
        for lap_number, start, arrival in arrivals
    ]
    result_df = run("lap_arrival_delay", raw_laps=laps)
    assert sorted_tuples(result_df) == [
        ("2024-08-14", 2, 0, 600, 0),
        ("2024-08-15", 2, 2, 50_000, 2),
    ]


def test_qualifying_to_finish(run):
    # The grid order is 1, 2, 3 and the finishing order is 2, 1, 3.
    sessions = [
        race(1, meeting_key=5),
        race(2, meeting_key=5, session_type="Qualifying"),
    ]
    qualifying_laps = [
        lap(2, 1, 1, 80),
        lap(2, 2, 1, 85),
        lap(2, 2, 2, 80.0004),
        lap(2, 3, 1, 81),
        lap(2, 4, 1, 70),
    ]
    result_df = run(
        "qualifying_to_finish",
        raw_laps=TWO_CAR_LAPS + qualifying_laps,
        raw_sessions=sessions,
    )
    assert sorted_tuples(result_df) == [
        ("Alpha", 1, 3, 0, pytest.approx(2 / 3), pytest.approx(0.5))
    ]


def test_podium_feature_screening(run):
    # Prior podium counts are 0, 1, 2 for Ada and always 0 for Bo. Podium rows have 0, 1, 0 and non-podium rows 2, 0, 0.
    sessions = [race(key, date_start=f"2024-05-0{key}") for key in (1, 2, 3)]
    drivers = [
        entry(key, car, name, None)
        for key in (1, 2, 3)
        for car, name in [(1, "Ada"), (2, "Bo")]
    ]
    podiums = make_podium_labels([1, 1, 0], [0, 0, 1])
    result_df = run(
        "podium_feature_screening",
        raw_sessions=sessions,
        raw_drivers=drivers,
        podium_labels=podiums,
    )
    stats_by_feature = {
        feature: stats for _, feature, *stats in sorted_tuples(result_df)
    }
    assert stats_by_feature["driver_podiums"] == pytest.approx(
        [6, 0, 3, 1 / 3, 2 / 3, 4 / 9]
    )
    assert stats_by_feature["team_starts"] == [6, 0, 3, 0, 0, 0.5]
    assert stats_by_feature["driver_pace"] == [6, 6, 0, None, None, None]
