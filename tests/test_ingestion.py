"""Tests for API ingestion into bronze tables, including failed and interrupted runs."""

from __future__ import annotations

from dataclasses import dataclass, field
from unittest.mock import patch

import pytest

from lapwright.plans.bronze import (
    IngestionFailed,
    bronze_laps,
    bronze_nested_fields,
    bronze_refresh,
    refresh_bronze,
    resume_fetching,
)
from lapwright.plans.landing import LANDING_TABLE, fetch_responses
from lapwright.plans.refresh import TABLES, full_refresh, refresh_all
from lapwright.plans.stored import refresh_and_report
from lapwright.quality.answers import payload_schema_drift, payload_schema_inference
from lapwright.quality.reconciliation import reconcile
from lapwright.sources.api import RecordedApi
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from tests.builders import attempts, table, write_folder
from tests.compare import assert_same_table, run_reference_sql, sorted_tuples
from tests.faults import Stopped, stopping_at

SESSIONS = [
    {"session_key": 1, "meeting_key": 5, "year": 2024, "session_type": "Race"},
    {"session_key": "2", "meeting_key": 5, "year": 2024, "session_type": "Race"},
    {"session_key": 3, "meeting_key": 5, "year": 2024, "session_type": "Qualifying"},
    {"session_type": "Race"},
]
CALLS = [
    (
        "meetings",
        "year=2024",
        200,
        [{"meeting_key": 5, "meeting_name": "Alpha GP", "year": 1999}],
    ),
    ("meetings", "year=2019", 200, [{"meeting_key": 6}]),
    ("sessions", "year=2024", 200, SESSIONS),
    (
        "drivers",
        "session_key=1",
        200,
        [{"session_key": 1, "driver_number": 7, "team_colour": 112233}],
    ),
    (
        "laps",
        "session_key=1",
        200,
        [{"session_key": 1, "driver_number": 7, "lap_duration": "90.5"}],
    ),
    (
        "laps",
        "session_key=2",
        200,
        [{"session_key": 2, "driver_number": 7, "lap_duration": 91}],
    ),
    ("laps", "session_key=3", 500, "not a race, so never asked for"),
    ("pit", "session_key=1", 404, "nothing"),
    ("weather", "session_key=1", 200, []),
]


@dataclass(frozen=True)
class SpyApi(RecordedApi):
    asked: list = field(default_factory=list)
    chunk_requests = 5

    def fetch(self, requests, endpoints):
        self.asked.extend(sorted_tuples(requests, "endpoint", "params"))
        return super().fetch(requests, endpoints)


@pytest.fixture
def api(spark):
    """Return a factory for a `SpyApi` that replays `CALLS`, with optional response overrides."""
    return lambda *overrides: SpyApi(
        table(spark, "api_responses", attempts(*CALLS, *overrides))
    )


def test_refresh_loads_seasons_and_their_races(namespace, api):
    source = api()
    loads = refresh_bronze(namespace, source, [2024])
    race_requests = [
        (name, f"session_key={key}")
        for name in ("drivers", "laps", "pit", "weather")
        for key in (1, 2)
    ]
    assert sorted(source.asked) == sorted(
        [("meetings", "year=2024"), ("sessions", "year=2024"), *race_requests]
    )
    assert [load.outcome for load in loads] == ["written"] * 4 + ["skipped"] * 2
    assert sorted_tuples(namespace.table("bronze_meetings")) == [(5, "Alpha GP", 2024)]
    assert sorted_tuples(namespace.table("bronze_drivers"), "team_colour") == [
        ("112233",)
    ]
    assert sorted_tuples(
        namespace.table("bronze_laps"), "session_key", "lap_duration"
    ) == [(1, 90.5), (2, 91.0)]
    assert not namespace.has("bronze_weather")


def test_unknown_fields_become_columns_and_propagate_to_silver(namespace, api):
    records = [
        {
            "lap_duration": 90,
            "gust": 1,
            "tyre": {"age": 2},
            "a.b c": True,
            "Lap_Duration": 5,
            "year": 1,
            "body": None,
        },
        {"lap_duration": 91, "gust": 1.5, "splits": [1, 2]},
    ]
    refresh_all(
        namespace,
        api(
            ("laps", "session_key=1", 200, records), ("laps", "session_key=2", 200, [])
        ),
    )
    extra_columns = (
        namespace.table("bronze_laps")
        .orderBy("lap_duration")
        .toArrow()
        .select(range(8, 15))
        .to_pydict()
    )
    assert extra_columns == {
        "Lap_Duration_": [5, None],
        "a.b c": [True, None],
        "body": [None, None],
        "gust": [1.0, 1.5],
        "splits": [None, [1, 2]],
        "tyre": [{"age": 2}, None],
        "year": [1, None],
    }
    assert {*extra_columns, "source_year"} <= set(
        namespace.table("silver_laps").columns
    )


def test_duplicate_session_is_requested_once_and_loaded_twice(namespace, api):
    source = api(("sessions", "year=2025", 200, SESSIONS[:1]))
    refresh_bronze(namespace, source)
    assert source.asked.count(("laps", "session_key=1")) == 1
    assert sorted_tuples(namespace.table("bronze_laps"), "session_key") == [
        (1,),
        (1,),
        (2,),
    ]


def test_only_non_empty_batch_overwrites_existing_table(namespace, api):
    refresh_bronze(
        namespace,
        api(("meetings", "year=2024", 200, [{"meeting_key": 4, "sponsor": "x"}])),
    )
    refresh_bronze(
        namespace,
        api(("laps", "session_key=1", 404, ""), ("laps", "session_key=2", 200, [])),
    )
    assert namespace.table("bronze_laps").count() == 2
    assert sorted_tuples(namespace.table("bronze_meetings")) == [(5, "Alpha GP", 2024)]


def test_failure_leaves_bronze_unchanged_and_resume_retries_only_failed_requests(
    namespace, api
):
    refresh_bronze(namespace, api())
    renamed_meeting = (
        "meetings",
        "year=2024",
        200,
        [{"meeting_key": 5, "meeting_name": "New name"}],
    )
    # Synthetic failed responses.
    failed_calls = [
        ("laps", "session_key=1", 200, '[{"lap'),
        ("pit", "session_key=2", None, None),
        ("sessions", "year=2025", 429, "[]"),
    ]
    with pytest.raises(IngestionFailed) as exc_info:
        refresh_bronze(namespace, api(renamed_meeting, *failed_calls))
    assert {load.outcome for load in exc_info.value.loads} == {"failed"}
    assert sorted_tuples(namespace.table("failed_requests"), "verdict") == [
        ("http_error",),
        ("no_answer",),
        ("not_json",),
    ]
    assert sorted_tuples(namespace.table("bronze_meetings"), "meeting_name") == [
        ("Alpha GP",)
    ]

    recovered_api = api(("sessions", "year=2025", 200, SESSIONS[1:2]))
    refresh_bronze(namespace, recovered_api, resume=True)
    assert sorted(recovered_api.asked) == [call[:2] for call in failed_calls]
    assert sorted_tuples(namespace.table("bronze_meetings"), "meeting_name") == [
        ("New name",)
    ]
    assert sorted_tuples(namespace.table("bronze_laps"), "session_key") == [
        (1,),
        (2,),
        (2,),
    ]
    assert namespace.table("failed_requests").isEmpty()


def test_resume_deduplicates_landed_responses(namespace, api):
    landed = sorted_tuples(fetch_responses(namespace, api()), "endpoint", "params")
    namespace.append(LANDING_TABLE, namespace.table(LANDING_TABLE), ["endpoint"])
    source = api()
    assert (
        sorted_tuples(
            resume_fetching(namespace, source).filter("reused"), "endpoint", "params"
        )
        == landed
    )
    assert source.asked == []


@pytest.mark.parametrize(
    "job", [bronze_laps, bronze_nested_fields, bronze_refresh, full_refresh]
)
def test_jobs_report_a_failed_run(spark, tmp_path, job):
    invalid_call = ("laps", "session_key=2", 200, '{"detail": "later"}')
    folder = write_folder(tmp_path, api_responses=attempts(*CALLS, invalid_call))
    assert_same_table(
        job(spark, folder).toArrow(), run_reference_sql(job.__name__, folder)
    )


@pytest.mark.parametrize("stopped_in", ["api_landing", "bronze_laps", "silver_laps"])
def test_resumed_refresh_recovers_from_crash(namespace, api, stopped_in):
    def snapshot_tables():
        return {
            name: sorted_tuples(namespace.table(name))
            for name in TABLES
            if namespace.has(name)
        }

    expected_counts = refresh_all(namespace, api())
    expected_tables = snapshot_tables()
    with stopping_at(stopped_in, "midway"), pytest.raises(Stopped):
        refresh_all(namespace, api())
    assert refresh_all(namespace, api(), resume=True) == expected_counts
    assert snapshot_tables() == expected_tables


def test_nested_types_are_inferred_at_any_depth_and_preserved_in_silver(namespace, api):
    first = {
        "lap_duration": 90,
        "car": {"gears": [{"n": 1}], "tag": 7, "Tag": "x"},
        "mixed": [1],
        "void": {},
    }
    second = {
        "lap_duration": 91,
        "car": {"gears": [{"n": 1.5, "up": True}, None], "tag": "a"},
        "mixed": "no",
    }
    refresh_all(
        namespace,
        api(
            ("laps", "session_key=1", 200, [first]),
            ("laps", "session_key=2", 200, [second]),
        ),
    )
    laps = (
        namespace.table("silver_laps")
        .orderBy("lap_duration")
        .select("car", "mixed", "void")
    )
    assert laps.dtypes[0] == (
        "car",
        "struct<Tag:string,gears:array<struct<n:double,up:boolean>>,tag_:string>",
    )
    assert laps.collect() == [
        (("x", [(1.0, None)], "7"), "[1]", "{}"),
        ((None, [(1.5, True), None], "a"), "no", None),
    ]


@pytest.mark.parametrize(
    "odd", [[], [{"lap_number": 4, "segments": 5, "tyre": "worn"}]]
)
def test_non_integer_array_elements_become_null_in_place(spark, tmp_path, odd):
    records = [
        {
            "lap_number": 1,
            "segments": [1, "2", 3.5, None, 4.0],
            "tyre": {"compound": " Soft", "age": 3},
        },
        {"lap_number": 2, "segments": [], "tyre": {}},
        {"lap_number": 3},
    ]
    calls = attempts(
        *CALLS,
        ("laps", "session_key=1", 200, records),
        ("laps", "session_key=2", 200, odd),
    )
    result = bronze_nested_fields(spark, write_folder(tmp_path, api_responses=calls))
    expected = [
        (1, [1, 2, None, None, 4], " Soft"),
        (2, [], None),
        (3, None, None),
        (4, None, None),
    ]
    assert (
        sorted_tuples(result, "lap_number", "segments", "tyre_compound")
        == expected[: 3 + len(odd)]
    )


def test_duplicate_json_key_counts_once_and_keeps_last_value(spark, tmp_path):
    calls = attempts(
        ("sessions", "year=2024", 200, SESSIONS),
        ("laps", "session_key=1", 200, '[{"a":"x","a":2},{"a":3}]'),
        ("laps", "session_key=2", 200, '[{"b":1e100,"c":{"k":1,"k":2}}]'),
    )
    folder = write_folder(tmp_path, api_responses=calls)
    fields = (
        payload_schema_inference(spark, folder)
        .filter("endpoint = 'laps'")
        .drop("endpoint")
    )
    assert sorted_tuples(fields) == [
        ("a", "long", 2, 1),
        ("b", "double", 1, 2),
        ("c", "object", 1, 2),
    ]
    drift = sorted_tuples(payload_schema_drift(spark, folder), "field_name", "drift")
    assert drift == [("a", "dropped"), ("b", "added"), ("c", "added")]

    namespace = Namespace.scratch(spark)
    loads = refresh_bronze(namespace, RecordedApi(DataFolder(spark, folder).responses))
    assert ("bronze_laps", 2, 0, 3, 3, "written") in loads
    stored = sorted_tuples(namespace.table("bronze_laps"), "a", "b", "c.k")
    assert stored == [(2, None, None), (3, None, None), (None, 1e100, 2)]


def test_refresh_and_report_uses_latest_lap_version(spark, tmp_path):
    def make_laps(*times):
        base_record = {
            "session_key": 1,
            "lap_number": 1,
            "started_at": "2024-08-14T12:00:00",
        }
        return [
            {**base_record, "driver_number": car, "lap_duration": time}
            for car, time in times
        ]

    overrides = [
        ("laps", "session_key=1", 200, make_laps((7, 90), (8, 91))),
        ("laps", "session_key=2", 200, make_laps((7, 94))),
    ]
    result = refresh_and_report(
        spark, write_folder(tmp_path, api_responses=attempts(*CALLS, *overrides))
    )
    assert sorted_tuples(
        result,
        "report",
        "year",
        "position",
        "driver_number",
        "gap_ms",
        "avg_lap_time_sec",
    ) == [
        ("race_classification", None, 1, 8, 0, None),
        ("race_classification", None, 2, 7, 3000, None),
        ("season_top_drivers", 2024, 1, None, None, 91.667),
    ]


def test_failed_refresh_returns_empty_report(spark, tmp_path):
    calls = attempts(*CALLS, ("pit", "session_key=1", 500, "down"))
    assert refresh_and_report(
        spark, write_folder(tmp_path, api_responses=calls)
    ).isEmpty()


def test_reconcile_reports_row_diffs_without_modifying_stored_tables(
    spark, namespace, api
):
    refresh_bronze(namespace, api())
    review = Namespace.scratch(spark)
    corrected = [{"session_key": 2, "driver_number": 7, "lap_duration": 92}] * 2
    changes = reconcile(
        review,
        DataFolder(spark, namespace),
        api(("laps", "session_key=2", 200, corrected)),
    )
    lap_changes = changes.filter("table_name = 'raw_laps'").drop("table_name")
    assert sorted_tuples(lap_changes) == [
        (1, 1, 1, 1, 0, 0, "same"),
        (2, 1, 2, 0, 2, 1, "changed"),
    ]
    assert sorted_tuples(
        review.table("added_to_raw_laps"), "lap_duration", "copies"
    ) == [(92, 2)]
    assert sorted_tuples(
        review.table("lost_from_raw_laps"), "lap_duration", "copies"
    ) == [(91, 1)]
    assert sorted_tuples(namespace.table("bronze_laps"), "lap_duration") == [
        (90.5,),
        (91,),
    ]


def test_reconcile_does_not_rewrite_diff_rows(spark, namespace, tmp_path, api):
    stored = DataFolder(
        spark, write_folder(tmp_path, raw_laps=[{"session_key": 1, "lap_duration": 80}])
    )
    with patch.object(namespace, "replace", wraps=namespace.replace) as write_spy:
        reconcile(namespace, stored, api())
    assert not {"added_to_raw_laps", "lost_from_raw_laps"} & {
        call.args[0] for call in write_spy.call_args_list
    }
    reopened = Namespace(spark, f"{namespace.name}_again", namespace.location)
    assert sorted_tuples(
        reopened.table("added_to_raw_laps"), "lap_duration", "copies"
    ) == [(90.5, 1), (91, 1)]
    assert sorted_tuples(reopened.table("lost_from_raw_laps")) == [
        (1, None, None, None, None, None, 80, None, 1)
    ]
    assert reopened.table("lost_from_raw_weather").isEmpty()


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_reconcile_counts_duplicates_and_null_keys_and_overwrites_previous_results(
    spark, tmp_path, api, table_format
):
    review = Namespace(
        spark, f"review_as_{table_format}", str(tmp_path / "review"), table_format
    )
    valid_lap = {"session_key": 1, "driver_number": 7, "lap_duration": 90.5}
    null_key_lap = {"lap_duration": 80}
    stored = DataFolder(
        spark,
        write_folder(
            tmp_path, raw_laps=[valid_lap, valid_lap, valid_lap, null_key_lap, {}]
        ),
    )
    for copies, expected_added in [(3, [(80, 2)]), (2, [(80, 1)]), (1, [])]:
        changes = reconcile(
            review, stored, api(("laps", "session_key=2", 200, [null_key_lap] * copies))
        )
        lap_changes = changes.filter("table_name = 'raw_laps'").drop("table_name")
        assert sorted_tuples(lap_changes) == [
            (1, 3, 1, 1, 0, 2, "changed"),
            (None, 2, copies, 1, copies - 1, 1, "changed"),
        ]
        assert (
            sorted_tuples(review.table("added_to_raw_laps"), "lap_duration", "copies")
            == expected_added
        )
        assert sorted_tuples(
            review.table("lost_from_raw_laps"), "lap_duration", "copies"
        ) == [(90.5, 2), (None, 1)]
