"""Tests for natural-language question answering. All questions and names are synthetic."""

from __future__ import annotations

import re
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from lapwright.analysis.facts import Facts
from lapwright.analysis.questions import answer_questions, self_service_questions
from tests.builders import entry, lap, race, table, write_folder
from tests.test_plans import explain_plan

ZOE = "Zoë ALDER"
BO = "Bo BEX"
CY = "Cy COLE"
RAIN = "Rain & Daughters"
TEAM = "Team 2000"

# Each expected row is (seasons, *entity names, value). Rankings are ordered by position.
ANSWERED = {
    "What was the best lap of Zoë ALDER in 2024?": [("2024", ZOE, 80)],
    "zoë  alder's fastest lap": [("all", ZOE, 80)],
    "Best lap of Zoë ALDER in 2023 and 2024": [("2023", ZOE, 95), ("2024", ZOE, 80)],
    "What was the best lap of driver Bo BEX at Beta Park?": [
        ("all", BO, "Beta Park", 79)
    ],
    "Who had the fastest lap at Alpha in 2024?": [("2024", ZOE, "Alpha", 88)],
    "Who were the top 3 fastest drivers in 2024?": [
        ("2024", ZOE, 86.667),
        ("2024", BO, 87.333),
        ("2024", CY, 99),
    ],
    "The pace of Bo BEX and Cy Cole at Alpha": [
        ("all", BO, "Alpha", 91.5),
        ("all", CY, "Alpha", 99),
    ],
    "How many races did Zoë ALDER enter from 2022 through 2024?": [
        ("2022, 2023, 2024", ZOE, 3)
    ],
    "Race count between 2023 and 2025": [("2023, 2024, 2025", 3)],
    "Quick question: mean lap time of Zoë ALDER in 2024 and 2023 combined, please": [
        ("2023, 2024", ZOE, 88.75)
    ],
    "How many pit stops did Rain & Daughters make in 2024?": [("2024", RAIN, 2)],
    "Laps of Team 2000 in 2024": [("2024", TEAM, 4)],
    "Average second sector time of Cy COLE while driving for team Team 2000": [
        ("all", CY, TEAM, 33)
    ],
    "Who had the most pit-out laps?": [("all", CY, 1)],
    "Did it rain at Alpha in 2023?": [("2023", "Alpha", 1)],
    "Which driver was slowest in 2024?": [("2024", CY, 99)],
    "Who had the highest best lap time for Team 2000?": [("all", CY, TEAM, 99)],
    "Who was the most consistent driver at Alpha?": [("all", BO, "Alpha", 0.707)],
    "Which team had the least consistent pit stops?": [("all", RAIN, 7.778)],
    "Which team had the fastest pit stop in 2024?": [("2024", RAIN, 19)],
    "Which crew had the fastest pit stops in 2024?": [("2024", TEAM, 21)],
    "Which circuit was the hottest?": [("all", "Beta Park", 25)],
    "Top two tracks by lowest average air temperature": [
        ("all", "Alpha", 21),
        ("all", "Beta Park", 25),
    ],
}
NO_DATA = [
    "What was the pace of Team 2000 in 2023?",
    "Best lap of Cy COLE at Beta Park",
    "Who was the fastest in 1999?",
    "Average humidity of Bo BEX",
]
# Expected unknown words per question, or None if every word is recognised but the question cannot be parsed.
REFUSED = {
    "Which driver had the most podiums in 2024?": "podiums",
    "What was the best lap of driver Nobody KNOWN in 2024?": "nobody known",
    "Who won the most races in 2024?": "won",
    "Best lap of Bo BEX with a full tank": "full tank",
    "Best lap of Bo BEX before 2024": "before",
    "Best lap from 2024": "from",
    "Average number of pit stops": "average",
    "Who had the fastest number of races?": None,
    "Who had the average lap time?": None,
    "What was the highest best lap time?": None,
    "Laps of Bo BEX and Cy COLE combined": None,
    "?": None,
    None: None,
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    roster = [
        (1, 1, ZOE, RAIN),
        (2, 1, ZOE, RAIN),
        (3, 1, "Zoë Alder ", RAIN),
        (2, 3, CY, TEAM),
    ]
    laps = [
        (1, 1, 1, 95),
        (2, 1, 1, 88),
        (2, 1, 2, 92),
        (2, 2, 1, 91),
        (2, 2, 2, 92),
        (3, 1, 1, 80),
        (3, 2, 1, 79),
    ]
    stops = [(1, 19), (1, 30), (2, 21)]
    weather = [(1, 12, 1), (2, 30, 0), (3, 25, 0)]
    questions = [*ANSWERED, *NO_DATA, *REFUSED, "Tell me about Rain & Daughters"]
    folder = write_folder(
        tmp_path_factory.mktemp("season"),
        raw_sessions=[
            race(1, year=2023),
            race(2),
            race(3, circuit_short_name="Beta Park"),
        ],
        raw_drivers=[
            entry(*args) for args in [*roster, (2, 2, BO, TEAM), (3, 2, BO, TEAM)]
        ],
        raw_laps=[
            *(lap(*args) for args in laps),
            lap(2, 3, 1, 99, duration_sector_2=33, is_pit_out_lap=True),
        ],
        raw_pit_stops=[
            {"session_key": 2, "driver_number": car, "pit_duration": seconds}
            for car, seconds in stops
        ],
        raw_weather=[
            {"session_key": key, "air_temperature": temp, "rainfall": rain}
            for key, temp, rain in weather
        ],
        analyst_questions=[
            {"question_id": index, "question": text}
            for index, text in enumerate(questions)
        ],
    )
    rows_by_question = {}
    for row in (
        self_service_questions(spark, folder)
        .orderBy("seasons", "position", "driver_name")
        .collect()
    ):
        rows_by_question.setdefault(row.question, []).append(row)
    return rows_by_question


@pytest.mark.parametrize("question", ANSWERED)
def test_supported_question_returns_expected_answer(answers, question):
    rows = answers[question]
    actual = [
        (
            row.seasons,
            *filter(None, [row.driver_name, row.team_name, row.circuit]),
            row.value,
        )
        for row in rows
    ]
    assert actual == ANSWERED[question]
    assert {row.status for row in rows} == {"answered"}


@pytest.mark.parametrize("question", NO_DATA)
def test_question_without_matching_data_returns_no_data_status(answers, question):
    assert [(row.status, row.value) for row in answers[question]] == [("no_data", None)]


@pytest.mark.parametrize("question", REFUSED)
def test_unparseable_question_returns_not_understood_status(answers, question):
    (row,) = answers[question]
    assert (row.status, row.unknown_words, row.value) == (
        "not_understood",
        REFUSED[question],
        None,
    )


def test_entity_only_question_returns_all_metrics_even_if_name_contains_keywords(
    answers,
):
    metrics = {
        row.figure
        for row in answers["Tell me about Rain & Daughters"]
        if row.status == "answered"
    }
    assert metrics >= {"average lap time", "laps", "pit stops"}


def lap_facts(spark, lap_counts) -> Facts:
    """Build Facts from a {driver: {season: lap count}} mapping."""
    rows = [
        (driver, year, count)
        for driver, seasons in lap_counts.items()
        for year, count in seasons.items()
    ]
    counts = spark.createDataFrame(rows, "driver string, year long, events long")
    null_dimensions = dict.fromkeys(["team", "circuit"], lit(None).cast("string"))
    null_stats = dict.fromkeys(
        ["count", "sum", "squares", "least"], lit(None).cast("double")
    )
    totals = counts.withColumns(
        {
            "measure": lit("lap"),
            "events": counts.events * 1.0,
            **null_dimensions,
            **null_stats,
        }
    )
    return Facts(
        totals,
        counts.selectExpr(
            "'driver' AS subject", "driver AS key", "driver AS spelling"
        ).distinct(),
    )


def ask(spark, facts, questions):
    """Return each question's (driver, value) pairs ordered by position, along with the executed plan."""
    rows = [
        {"question_id": index, "question": text} for index, text in enumerate(questions)
    ]
    result = answer_questions(table(spark, "analyst_questions", rows), facts)
    answers_by_question = {}
    for row in sorted(result.collect(), key=lambda row: row.position or 0):
        answers_by_question.setdefault(row.question, []).append(
            (row.driver_name, row.value)
        )
    return answers_by_question, explain_plan(result)


def test_rankings_at_scale_are_exact_and_shuffle_only_top_n_rows(spark, monkeypatch):
    monkeypatch.setattr(
        "lapwright.analysis.questions._PAIRS_PER_TASK", 50_000, raising=False
    )
    years = range(2015, 2025)
    lap_counts = {
        f"car{car}": {year: car * year % 13 for year in years[car % 5 :: 5]}
        for car in range(5000)
    }
    expected = {}
    for (first, last), (direction, sign) in product(
        combinations(years, 2), [("fewest", 1), ("most", -1)]
    ):
        counts_in_range = {
            name: [n for year, n in seasons.items() if first <= year <= last]
            for name, seasons in lap_counts.items()
        }
        ranking = sorted(
            (sign * sum(counts), name)
            for name, counts in counts_in_range.items()
            if counts
        )
        limit = 3000 if (first, last, direction) == (2015, 2024, "most") else 3
        question = f"Which {limit} drivers had the {direction} laps from {first} through {last}?"
        expected[question] = [
            (name, sign * sort_key) for sort_key, name in ranking[:limit]
        ]

    actual, plan = ask(spark, lap_facts(spark, lap_counts), expected)
    assert actual == expected
    pair_count = len(expected) * len(lap_counts)
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))
        < pair_count / 10
    )
    assert (
        max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)))
        > pair_count / 50_000
    )


def test_season_sums_ignore_null_totals_and_limits_apply_per_question(spark):
    lap_counts = {
        "ada": {2023: 4, 2024: None, None: 5},
        "bo": {2023: None, 2024: 6},
        "cy": {2024: None},
    }
    expected = {
        "Who had the most laps?": [("ada", 9)],
        "Which 3 drivers had the most laps?": [("ada", 9), ("bo", 6)],
        "Which 3 drivers had the most laps from 2023 through 2024?": [
            ("bo", 6),
            ("ada", 4),
        ],
        "Who had the fewest laps in 2024?": [("bo", 6)],
        "Laps of Ada in 2024": [("ada", None)],
    }
    assert ask(spark, lap_facts(spark, lap_counts), expected)[0] == expected
