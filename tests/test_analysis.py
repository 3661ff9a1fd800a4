"""Threshold and edge case tests for the analyses, with hand-calculated expected values."""

from __future__ import annotations

from functools import partial

import pytest

from lapwright.analysis.circuits import find_lap_records
from lapwright.analysis.drivers import build_team_history
from lapwright.analysis.laps import (
    find_anomalous_laps,
    filter_racing_laps,
    compute_rolling_pace,
    compute_stints,
)
from lapwright.analysis.pit_stops import find_undercuts
from lapwright.analysis.races import find_slow_periods
from lapwright.quality.answers import validate_responses
from lapwright.quality.laps import missing_laps
from tests.builders import at, attempts, entry, lap, race, table
from tests.compare import sorted_tuples


@pytest.fixture
def rows(spark):
    return partial(table, spark)


def test_racing_laps_include_lap_at_exactly_107_percent(rows):
    times = [70.1, 70.1, 70.1, 75.007, 75.008]
    laps = rows(
        "raw_laps", [lap(1, 1, number, time) for number, time in enumerate(times, 1)]
    )
    racing_laps = filter_racing_laps(
        laps, rows("raw_sessions", [race(1)]), rows("raw_pit_stops", [])
    )
    assert sorted_tuples(racing_laps, "lap_number", "session_median") == [
        (2, 70.1),
        (3, 70.1),
        (4, 70.1),
    ]


def test_lap_at_exactly_six_mads_is_not_anomalous(rows):
    times = [89.399, 89.9, 90.0, 90.0, 90.1, 90.1, 90.6]
    result = find_anomalous_laps(
        rows("raw_laps", [lap(1, car, 1, time) for car, time in enumerate(times)])
    )
    assert sorted_tuples(
        result, "lap_time_seconds", "field_median", "field_mad", "score"
    ) == [(89.399, 90.0, 0.1, -6.01)]


def test_slow_period_requires_three_cars_and_more_than_120_percent(rows):
    lap_times = {
        **dict.fromkeys(range(1, 9), 80.1),
        9: 96.12,
        10: 96.121,
        11: 120.15,
        13: 100.0,
    }
    laps = [
        lap(1, car, number, time)
        for number, time in lap_times.items()
        for car in range(3)
    ] + [lap(1, 0, 12, 200.0)]
    periods = find_slow_periods(rows("raw_laps", laps), rows("raw_sessions", [race(1)]))
    assert sorted_tuples(periods) == [
        (1, 10, 11, 1.5),
        (1, 13, 13, pytest.approx(100 / 80.1)),
    ]


def test_undercut_is_evaluated_two_laps_after_rival_pit_stop(rows):
    starts = [(1, 5, 0), (2, 5, 1), (3, 5, 2), (1, 8, 301), (2, 8, 300)]
    stops = [
        {"session_key": 1, "driver_number": car, "lap_number": n}
        for car, n in [(2, 5), (3, 5), (1, 6), (2, 7)]
    ]
    laps = rows(
        "raw_laps",
        [
            lap(1, car, number, 90, started_at=at(second))
            for car, number, second in starts
        ],
    )
    undercuts = find_undercuts(
        laps, rows("raw_pit_stops", stops), rows("raw_sessions", [race(1)])
    )
    assert sorted_tuples(undercuts) == [(1, 2, 5, 1, 6, True)]


def test_lap_records_alternate_between_overlapping_races(rows):
    history = [
        (1, 0, 95),
        (2, 10, 94),
        (1, 20, 94),
        (1, 30, 93),
        (3, 30, 93.5),
        (2, 40, 92),
        (4, 50, 92),
        (4, 60, 91),
    ]
    laps = rows(
        "raw_laps",
        [
            lap(session, 1, 1, time, started_at=at(second))
            for session, second, time in history
        ],
    )
    records = find_lap_records(
        laps, rows("raw_sessions", [race(session) for session in range(1, 5)])
    )
    assert sorted_tuples(records, "record_number", "session_key") == list(
        enumerate([1, 2, 1, 2, 4], 1)
    )


def test_returning_to_a_team_adds_a_new_history_row(rows):
    teams = ["Red", "Red", "Blue", "Red"]
    sessions = rows(
        "raw_sessions",
        [race(day, date_start=f"2024-03-0{day + 1}") for day in range(4)],
    )
    history = build_team_history(
        rows(
            "raw_drivers", [entry(day, 1, "A", team) for day, team in enumerate(teams)]
        ),
        sessions,
    )
    assert sorted_tuples(history, "spell", "team_name", "appearances") == [
        (1, "Red", 2),
        (2, "Blue", 1),
        (3, "Red", 1),
    ]


def test_lap_analyses_handle_one_car_with_thousands_of_laps(rows):
    lap_numbers = [number for number in range(1, 3001) if not 60 <= number <= 130]
    laps = rows(
        "raw_laps",
        [lap(1, 1, n, 80 + n / 100, is_pit_out_lap=n == 2000) for n in lap_numbers],
    )
    assert sorted_tuples(missing_laps(laps)) == [(1, 1, 60, 130, 71)]
    assert sorted_tuples(
        compute_stints(laps), "first_lap", "last_lap", "slope_sec_per_lap"
    ) == [
        (1, 1999, pytest.approx(0.01)),
        (2000, 3000, pytest.approx(0.01)),
    ]
    partial_window_laps = sorted_tuples(
        compute_rolling_pace(laps).filter("window_laps < 5"), "lap_number"
    )
    assert partial_window_laps == [
        (number,) for number in (1, 2, 3, 4, 131, 132, 133, 134)
    ]


def test_invalid_responses_are_quarantined_with_request_and_body(rows, namespace):
    # The truncated body is synthetic test data.
    calls = attempts(
        ("laps", "session_key=1", 200, '[{"a"'),
        ("laps", "session_key=1", 200, [{"a": 1}]),
    )
    result = validate_responses(namespace, rows("api_responses", calls))
    assert sorted_tuples(result) == [(0, "not_json", None, False), (1, "ok", 1, True)]
    quarantined = namespace.table("quarantined_responses")
    assert sorted_tuples(quarantined, "params", "body", "verdict") == [
        ("session_key=1", '[{"a"', "not_json")
    ]
