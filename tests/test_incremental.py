"""Test that incremental merges are idempotent and match a full rebuild, even after a crash."""

from __future__ import annotations

from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest

from lapwright.plans.incremental import (
    reload_weather,
    store_laps,
    store_weather,
    update_driver_stats,
    upsert_laps,
)
from lapwright.plans.silver import clean_sessions
from lapwright.schemas import BRONZE_LAPS, LAP_KEY
from lapwright.sources.folder import DataFolder
from tests.builders import at, attempts, entry, lap, race, table
from tests.compare import assert_same_table, run_reference_sql, sorted_tuples
from tests.faults import Stopped, stopping_at


@pytest.mark.parametrize("stopped_in", ["merged_car_totals", "merged_driver_stats"])
def test_driver_stats_match_full_rebuild_after_crash_and_reruns(
    spark, namespace, unruly_dir, stopped_in
):
    data = DataFolder(spark, unruly_dir)
    sessions = clean_sessions(data.sessions, data.meetings)
    update = partial(update_driver_stats, namespace, data.laps, data.drivers, sessions)
    update(until=at(1800))
    with stopping_at(stopped_in, "midway"), pytest.raises(Stopped):
        update(until=at(50_000))
    for _ in range(2):
        stats = update(until=at(1e9)).drop("last_received_at")
        assert_same_table(
            stats.toArrow(), run_reference_sql("gold_driver_stats", unruly_dir)
        )


def test_update_includes_laps_at_watermark_and_late_arriving_dimensions(
    spark, namespace
):
    def update(laps, sessions, drivers, until):
        silver_sessions = clean_sessions(
            table(spark, "raw_sessions", sessions), table(spark, "raw_meetings", [])
        )
        raw_dfs = table(spark, "raw_laps", laps), table(spark, "raw_drivers", drivers)
        stats = update_driver_stats(namespace, *raw_dfs, silver_sessions, at(until))
        return sorted_tuples(
            stats, "driver_name", "races", "total_laps", "best_lap_time_sec"
        )

    laps = [
        lap(1, 7, 1, 90),
        lap(1, 7, 2, 91, received_at=at(10)),
        lap(500, 7, 1, 80),
        lap(900, 7, 1, 70),
    ]
    sessions = [race(1), race(900)]
    drivers = [entry(session, 7, "Ada", "Red") for session in (1, 500)]
    assert update(laps, sessions, drivers, 10) == [("Ada", 1, 1, 90), (None, 1, 1, 70)]
    laps.append(lap(1, 7, 3, 89, received_at=at(10)))
    assert update(laps, sessions, drivers, 20) == [("Ada", 1, 3, 89), (None, 1, 1, 70)]
    sessions.append(race(500))
    assert update(laps, sessions, drivers, 20) == [("Ada", 2, 4, 80), (None, 1, 1, 70)]
    drivers.append(entry(900, 7, "Ada", "Red"))
    assert update(laps, sessions, drivers, 30) == [("Ada", 3, 5, 70)]


def test_upsert_replaces_full_rows_and_recovers_from_crash(spark, namespace):
    stored = [
        lap(1, 1, 1, 90),
        lap(1, 1, 2, 91),
        lap(1, 1, 3, 92),
        lap(2, 1, 1, 93),
        lap(1, None, 1, 94),
    ]
    store_laps(namespace, table(spark, "raw_laps", stored))
    times = [(1, 90), (2, 80), (2, None), (4, 95), (None, 96)]
    fetched = [
        {"session_key": 1, "driver_number": 1, "lap_number": n, "lap_duration": time}
        for n, time in times
    ]
    responses = table(
        spark, "api_responses", attempts(("laps", "session_key=1", 200, fetched))
    )
    with stopping_at("merged_laps", "midway"), pytest.raises(Stopped):
        upsert_laps(namespace, responses)
    for _ in range(2):
        merged = upsert_laps(namespace, responses)
        assert sorted_tuples(
            merged, "session_key", "lap_number", "lap_duration", "merge_action"
        ) == [
            (1, 1, 90, "unchanged"),
            (1, 2, None, "updated"),
            (1, 3, 92, "unchanged"),
            (1, 4, 95, "inserted"),
            (2, 1, 93, "unchanged"),
        ]
    assert sorted_tuples(
        namespace.table("quarantined_stored_laps"), "lap_duration"
    ) == [(94,)]
    assert sorted_tuples(
        namespace.table("quarantined_fetched_laps"), "lap_duration"
    ) == [(96,)]


def test_store_laps_prunes_unused_columns_but_quarantines_full_rows(spark, namespace):
    tied = [
        lap(1, 1, 1, seconds, trap_speed=speed)
        for seconds, speed in [(None, 1), (91, 2), (90, 3), (90, None)]
    ]
    null_key_laps = [lap(1, None, 1, 92, started_at=at(5), trap_speed=300)] * 2
    with patch.object(
        namespace, "replace_partitions", wraps=namespace.replace_partitions
    ) as write_spy:
        store_laps(
            namespace,
            table(
                spark,
                "raw_laps",
                [*tied, lap(1, 1, 1, 80, received_at=at(-1)), *null_key_laps],
            ),
        )
    _, written_df = write_spy.call_args.args
    plan = written_df._jdf.queryExecution().optimizedPlan().toString()
    assert "trap_speed" not in plan and "started_at" not in plan
    assert sorted_tuples(namespace.table("merged_laps"), "lap_duration") == [(90,)]
    assert sorted_tuples(namespace.table("quarantined_stored_laps")) == sorted_tuples(
        table(spark, "raw_laps", null_key_laps)
    )


def make_lap_responses(spark, *laps):
    """Build one synthetic API response with a record per `(session_key, driver_number, lap_number, lap_duration)`."""
    records = [dict(zip([*LAP_KEY, "lap_duration"], fields)) for fields in laps]
    return table(
        spark, "api_responses", attempts(("laps", "session_key=1", 200, records))
    )


def test_fetched_lap_quarantine_scans_only_null_key_rows(spark, namespace):
    rows_scanned = {}

    def count_scanned_rows(name, df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned[name] = scan.metrics().apply("numOutputRows").value()

    with patch.object(namespace, "replace", count_scanned_rows):
        upsert_laps(
            namespace,
            make_lap_responses(
                spark, (1, 1, None, 90), *((1, 1, number, 90) for number in range(50))
            ),
        )
    assert rows_scanned == {"quarantined_fetched_laps": 1}


@pytest.mark.parametrize(
    "keyless", [[], [(None, 1, 1, 80), (1, None, 1, None), (1, None, 1, None)]]
)
@pytest.mark.parametrize("keyed", [[], [(1, 1, 1, None)]])
def test_upsert_deduplicates_by_key_and_quarantines_all_null_key_rows(
    spark, namespace, keyed, keyless
):
    responses = make_lap_responses(spark, *keyed, *keyless)
    assert (
        sorted_tuples(
            upsert_laps(namespace, responses.union(responses)), *LAP_KEY, "lap_duration"
        )
        == keyed
    )
    quarantined = namespace.table("quarantined_fetched_laps")
    assert quarantined.columns == [
        "fetched_at",
        "response_id",
        "record_index",
        *BRONZE_LAPS.names,
    ]
    assert Counter(sorted_tuples(quarantined, *LAP_KEY, "lap_duration")) == Counter(
        keyless * 2
    )


def test_weather_reload_overwrites_only_sessions_with_fetched_readings(
    spark, namespace
):
    stored = [{"session_key": key, "humidity": 1} for key in (1, 1, 2, 3, None)]
    store_weather(namespace, table(spark, "raw_weather", stored))
    calls = attempts(
        (
            "weather",
            "session_key=1",
            200,
            [{"session_key": 1, "humidity": 2}, {"humidity": 2}],
        ),
        ("weather", "session_key=2", 200, [{"session_key": 2, "humidity": 2}]),
        ("weather", "session_key=2", 200, []),
        ("weather", "session_key=3", 503, "busy"),
    )
    for _ in range(2):
        weather = reload_weather(namespace, table(spark, "api_responses", calls))
        assert sorted_tuples(weather, "session_key", "humidity") == [
            (1, 2),
            (2, 1),
            (3, 1),
            (None, 1),
        ]
    assert sorted_tuples(namespace.table("failed_requests"), "params") == [
        ("session_key=3",)
    ]
