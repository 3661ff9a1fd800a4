"""Tests for column expressions, using Python's decimal arithmetic and JSON parser as references."""

from __future__ import annotations

import json
import statistics
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, count, lit

from lapwright.functions import payloads
from lapwright.functions.numbers import (
    exact_mean,
    exact_square_sum,
    exact_sum,
    round_half_up,
    stddev_from_sums,
)
from lapwright.functions.text import folded_name
from lapwright.functions.times import iso_instant, utc_day
from lapwright.operators.rows import create_literal_df
from lapwright.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, columns


def evaluate(spark, expression, values, data_type=STRING):
    df = create_literal_df(
        spark, [[value] for value in values], columns(value=data_type)
    )
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.001"), ROUND_HALF_UP))


def test_round_half_up_rounds_ties_away_from_zero(spark):
    values = [1.0005, -1.0005, 2.6745, 80.0004999, 1799.9995, -0.0001, None]
    rounded = evaluate(spark, lambda value: round_half_up(value, 3), values, DOUBLE)
    assert list(map(str, rounded)) == [
        "1.001",
        "-1.001",
        "2.675",
        "80.0",
        "1800.0",
        "0.0",
        "None",
    ]


def test_rounded_mean_and_stddev_match_decimal_arithmetic(spark):
    rng = Random(3)
    groups = []
    for _ in range(2000):
        base_value, other_value = (
            Decimal(rng.randint(-5_000, 1_800_000)) / 1000 for _ in range(2)
        )
        # Half the time, two values give a rounding tie in the mean; three equal values plus one do so in the stddev.
        groups.append([base_value] * rng.choice([1, 3]) + [other_value])
    rows = [
        (group, float(value)) for group, values in enumerate(groups) for value in values
    ]
    value = col("value")
    stddev = stddev_from_sums(exact_sum(value), exact_square_sum(value), count(value))
    result = (
        create_literal_df(spark, rows, columns(group=BIGINT, value=DOUBLE))
        .repartition(5)
        .groupBy("group")
        .agg(round_half_up(exact_mean(value), 3), round_half_up(stddev, 3))
    )
    assert sorted(map(tuple, result.collect())) == [
        (group, half_up(statistics.mean(values)), half_up(statistics.stdev(values)))
        for group, values in enumerate(groups)
    ]


def test_stddev_of_many_identical_values_is_zero(spark):
    value = lit(91.237)
    stddev = stddev_from_sums(exact_sum(value), exact_square_sum(value), count("*"))
    assert spark.range(100_000).agg(stddev).first()[0] == 0.0


def test_equivalent_iso_strings_parse_to_same_timestamp(spark):
    iso_strings = [
        "2024-03-01T00:00:00Z",
        "2024-03-01 00:00:00",
        "2024-03-01T02:00:00.000+02:00",
        "2024-02-29T20:30:00-0330",
        "2024-03-01T05:00+05",
        " 2024-03-01T00:00 ",
        "2024-03-01",
    ]
    assert set(evaluate(spark, iso_instant, iso_strings)) == {
        datetime(2024, 3, 1, tzinfo=timezone.utc)
    }


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        "",
        "TBC",
        "2024",
        "now",
        "T10:00:00",
        "2023-02-29T10:00:00Z",
        "2024-03-01T25:00:00",
        None,
    ]
    assert set(evaluate(spark, iso_instant, values)) == {None}


def test_day_boundary_is_midnight_utc(spark):
    instants = [
        datetime(2024, 3, 1, 23, 59, 59, 999999, timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, utc_day, instants, TIMESTAMP) == [
        instant.date() for instant in instants
    ]


def test_names_normalize_case_whitespace_and_unicode_form_but_keep_accents(spark):
    assert evaluate(spark, folded_name, [" Zoë \t AL\n", "ZOË al", "Zoe Al"]) == [
        "zoë al",
        "zoë al",
        "zoe al",
    ]


# Synthetic response bodies, most of them deliberately malformed.
BODIES = [
    "[]",
    " [ {} ,\n{} ] ",
    '[{"a": 1, "a": 2}]',
    '[{"a": [1, {"b": "]"}]}]',
    '[{"_end_of_body": "text"}]',
    '[{"a": 1}] trailing',
    '[{"a": 1}],[{"a": 1}]',
    '[{"a": 1}]]',
    '[{"a": 1},]',
    '[{"a": 1}',
    "[{'a': 1}]",
    '[{"a": 01}]',
    '{"a": 1}',
    '[{"a": 1}, 2]',
    '[{"a": 1}, null]',
    '["{}"]',
    '[""]',
    "[[{}]]",
    "null",
    "12",
    '""',
    "",
    " ",
]


def test_body_validation_matches_strict_json_parser(spark):
    def get_expected(body):
        try:
            value = json.loads(body)
        except ValueError:
            return False, None
        return True, (
            len(value)
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else None
        )

    actual = zip(
        evaluate(spark, payloads.is_json, BODIES),
        evaluate(spark, payloads.record_count, BODIES),
    )
    assert dict(zip(BODIES, actual)) == {body: get_expected(body) for body in BODIES}


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            DOUBLE,
            {
                "1": 1.0,
                "80.631": 80.631,
                "-1e2": -100.0,
                "n/a": None,
                "NaN": None,
                "inf": None,
                "1d": None,
            },
        ),
        (
            DOUBLE,
            {
                "1e100": 1e100,
                "1e-100": 1e-100,
                "9.05e+001": 90.5,
                "1e999": None,
                "-1e999": None,
            },
        ),
        (
            BIGINT,
            {
                "7": 7,
                "7.0": 7,
                "7.5": None,
                "9007199254740993": 2**53 + 1,
                "1e30": None,
                "true": None,
            },
        ),
        (BOOLEAN, {"true": True, "false": False, "1": None, "yes": None}),
        (STRING, {"001122": "001122", " a ": " a "}),
    ],
)
def test_try_cast_text_returns_null_for_invalid_values(spark, kind, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, lambda text: payloads.try_cast_text(text, kind), cases),
            )
        )
        == cases
    )
