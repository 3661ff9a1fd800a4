"""Tests for the silver and gold layers, using a small race weekend with hand-calculated expected values."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapwright.plans import gold, reports
from lapwright.plans.inputs import RawInputs
from lapwright.plans.silver import TableFlow, refresh_silver
from lapwright.schemas import FOLDER_TABLES
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from tests.builders import lap, race, write_folder
from tests.compare import assert_same_table, run_reference_sql, sorted_tuples

WEEKEND = {
    "raw_meetings": [(1, "Alpha GP", 2024)],
    "raw_sessions": [
        (10, 1, 2024, "Race", "Alpha", None, "Northland"),
        (11, 1, 2024, "Race", "Alpha", None, "Northland"),
        (12, 1, 2024, "Qualifying", "Alpha", None, "Northland"),
        (13, 2, 2024, "Race", "Beta", None, "Southland"),
    ],
    "raw_drivers": [
        (10, 1, "Driver A", "DRA", "Red"),
        (10, 1, "Driver A", "DRA", None),
        (10, 2, "Driver B", "DRB", "Blue"),
        (11, 1, "Driver A", "DRA", "Blue"),
        (12, 1, "Driver A", "DRA", "Red"),
    ],
    "raw_laps": [
        (10, 1, 1, 30, 30, 30, 90, False),
        (10, 1, 2, 31, 31, 30, None, True),
        (10, 1, 3, None, 30, 30, None, False),
        (10, 1, 4, 30, 30, 30, 0, False),
        (10, 2, None, 31, 31, 32, 94, None),
        (11, 1, 1, 29, 29, 30, 88, False),
        (12, 1, 1, 27, 27, 26, 80, False),
        (13, 9, 1, 33, 33, 34, 100, False),
    ],
    "raw_pit_stops": [(10, 1, 20), (10, 1, 24), (10, 1, None), (13, 9, 30)],
    "raw_weather": [
        (10, 20, 30, 50, 1, 0),
        (10, 21, 32, None, 2, 1),
        (11, 18, 25, 70, 3, None),
    ],
}
EXPECTED = {
    "gold_driver_stats": [
        ("Driver A", "DRA", "Blue", 2024, 1, 1, 88, 88, None, 29, 29, 30, 0),
        ("Driver A", "DRA", "Red", 2024, 1, 2, 91, 90, 1.414, 30.5, 30.5, 30, 1),
        ("Driver B", "DRB", "Blue", 2024, 1, 0, 94, 94, None, 31, 31, 32, None),
        (None, None, None, 2024, 1, 1, 100, 100, None, 33, 33, 34, 0),
    ],
    "gold_circuit_stats": [
        ("Alpha", "Alpha GP", "Northland", 2024, 88, 88, None, 1, 1, 18, 25, 70, 3, 0),
        ("Alpha", "Alpha GP", "Northland", 2024, 92, 90, 2, 2, 3, 20.5, 31, 50, 1.5, 1),
        (
            "Beta",
            None,
            "Southland",
            2024,
            100,
            100,
            None,
            1,
            1,
            None,
            None,
            None,
            None,
            None,
        ),
    ],
    "gold_constructor_performance": [
        ("Red", 2024, 3, 22, 20, 2.828, 1, 2, 91, 1.414),
        (None, 2024, 1, 30, 30, None, 1, None, None, None),
    ],
}


def build_layers(spark, folder, **options):
    namespace = Namespace.scratch(spark)
    raw = RawInputs.from_folder(DataFolder(spark, folder))
    return (
        namespace,
        refresh_silver(namespace, raw, **options),
        gold.refresh_gold(namespace, raw),
    )


@pytest.fixture(scope="module")
def weekend_dir(tmp_path_factory):
    tables = {
        name: [dict(zip(FOLDER_TABLES[name].names, row)) for row in rows]
        for name, rows in WEEKEND.items()
    }
    return write_folder(tmp_path_factory.mktemp("weekend"), **tables)


def test_refresh_produces_expected_tables(spark, weekend_dir):
    namespace, silver_counts, gold_counts = build_layers(
        spark, weekend_dir, strict=True
    )
    assert silver_counts == [
        TableFlow("silver_sessions", 4, 4, 4),
        TableFlow("silver_laps", 8, 8, 6),
    ]
    assert gold_counts == {
        "race_laps": 5,
        **{name: len(rows) for name, rows in EXPECTED.items()},
    }
    assert {name: sorted_tuples(namespace.table(name)) for name in EXPECTED} == EXPECTED


@pytest.mark.parametrize("name", EXPECTED)
def test_pre_aggregating_before_join_produces_same_tables(spark, weekend_dir, name):
    assert sorted_tuples(getattr(gold, name)(spark, weekend_dir)) == EXPECTED[name]


def test_gold_from_stored_silver_matches_reference_sql(spark, unruly_dir):
    namespace, _, gold_counts = build_layers(spark, unruly_dir)
    for name in EXPECTED:
        assert_same_table(
            namespace.table(name).toArrow(), run_reference_sql(name, unruly_dir)
        )
    assert (
        namespace.table("gold_circuit_stats").agg(F.sum("total_laps")).first()[0]
        == gold_counts["race_laps"]
    )


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ({"raw_sessions": [race(1, date_start="TBC")]}, "date_start: TBC"),
        ({"raw_laps": [lap(1, 1, 4294967295, 90)]}, "lap_number: 4294967295"),
    ],
)
def test_strict_mode_reports_invalid_value_before_writing(
    spark, namespace, tmp_path, tables, complaint
):
    raw = RawInputs.from_folder(DataFolder(spark, write_folder(tmp_path, **tables)))
    with pytest.raises(ValueError, match=complaint):
        refresh_silver(namespace, raw, strict=True)
    assert not namespace.has("silver_sessions")


def test_lap_preview_returns_ten_silver_laps(spark, unruly_dir):
    preview = reports.lap_preview(spark, unruly_dir)
    silver_rows = (
        run_reference_sql("silver_laps", unruly_dir).select(preview.columns).to_pylist()
    )
    preview_counts = Counter(sorted_tuples(preview))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(tuple(row.values()) for row in silver_rows)


def test_driver_directory_is_sorted_by_team_with_nulls_first(spark, sample_dir):
    teams = [
        row.team_name for row in reports.driver_directory(spark, sample_dir).collect()
    ]
    assert teams == sorted(teams, key=lambda team: (team is not None, team))
