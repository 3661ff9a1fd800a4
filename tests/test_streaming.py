"""Each stream matches its batch result, despite out-of-order input and a failure midway through a micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapwright.plans.silver import clean_sessions
from lapwright.session import run_concurrently, get_shared_dir
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.streaming.laps import (
    start_current_laps,
    start_lap_records,
    start_silver_laps,
)
from lapwright.streaming.pit_stops import start_out_lap_pairs
from lapwright.streaming.standings import start_driver_pace, start_leaderboard
from lapwright.streaming.weather import start_weather_outages, start_weather_windows
from tests.builders import arrow_table, at, attempts, entry, lap, race, table
from tests.compare import assert_same_table, run_reference_sql, sorted_tuples
from tests.faults import stopping_at


class StreamCase(NamedTuple):
    start: Callable
    feeds: list[str]
    table: str
    lookups: Callable = lambda data: []
    shown: str = "true"


STREAMS = {
    "stream_bronze_laps": StreamCase(
        start_lap_records, ["api_responses"], "live_lap_records"
    ),
    "stream_silver_laps": StreamCase(
        start_silver_laps,
        ["raw_laps"],
        "live_silver_laps",
        lambda data: [data.drivers, clean_sessions(data.sessions, data.meetings)],
    ),
    "stream_lap_corrections": StreamCase(
        start_current_laps, ["raw_laps"], "live_current_laps"
    ),
    "stream_driver_stats": StreamCase(
        start_driver_pace,
        ["raw_laps"],
        "live_driver_pace",
        lambda data: [data.sessions, data.drivers],
    ),
    "stream_leaderboard": StreamCase(
        start_leaderboard, ["raw_laps"], "live_leaderboard"
    ),
    "stream_pit_out_laps": StreamCase(
        start_out_lap_pairs, ["raw_pit_stops", "raw_laps"], "live_out_lap_pairs"
    ),
    "stream_weather_windows": StreamCase(
        start_weather_windows, ["raw_weather"], "live_weather_windows"
    ),
    "stream_weather_outages": StreamCase(
        start_weather_outages,
        ["raw_weather"],
        "live_weather_outages",
        shown="resumed_at IS NOT NULL",
    ),
}


def deliver(input_dir: Path, feed: str, rows) -> None:
    feed_dir = input_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    # Write, then rename atomically, so a running query never reads a partial file.
    pq.write_table(rows, input_dir / "arriving")
    (input_dir / "arriving").rename(
        feed_dir / f"delivery-{len(list(feed_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_reordering_and_restarts(
    spark, namespace, unruly_dir, tmp_path, name
):
    stream = STREAMS[name]
    source = DataFolder(spark, str(tmp_path))
    namespace.sessions_per_part = 4

    def process_split(split_index: int) -> None:
        for feed in stream.feeds:
            rows = pq.read_table(f"{unruly_dir}/{feed}.parquet")
            deliver(
                tmp_path,
                feed,
                rows.filter(
                    np.random.default_rng(0).integers(3, size=len(rows)) == split_index
                ),
            )
        input_dfs = [source.stream(feed, files_per_batch=1) for feed in stream.feeds]
        stream.start(
            namespace, *input_dfs, *stream.lookups(DataFolder(spark, unruly_dir))
        ).awaitTermination()

    process_split(0)
    with stopping_at(stream.table, "midway"), pytest.raises(
        StreamingQueryException, match="stopped midway"
    ):
        process_split(1)
    process_split(2)
    expected = run_reference_sql(name, unruly_dir)
    actual_df = (
        namespace.table(stream.table).filter(stream.shown).select(expected.column_names)
    )
    assert_same_table(actual_df.toArrow(), expected)


def test_late_readings_split_and_remove_an_outage(spark, namespace, tmp_path):
    def ingest_and_get_outage_durations(*seconds):
        readings = [{"session_key": 1, "measured_at": at(second)} for second in seconds]
        deliver(tmp_path, "raw_weather", arrow_table("raw_weather", readings))
        start_weather_outages(
            namespace, DataFolder(spark, str(tmp_path)).stream("raw_weather")
        ).awaitTermination()
        return [
            duration
            for (duration,) in sorted_tuples(
                namespace.table("live_weather_outages").dropna(), "silence_sec"
            )
        ]

    assert ingest_and_get_outage_durations(0, 900) == [900]
    assert ingest_and_get_outage_durations(300.5) == [300.5, 599.5]
    assert ingest_and_get_outage_durations(300, 600) == []


def test_invalid_rows_are_quarantined(spark, namespace, tmp_path):
    responses = attempts(
        ("laps", "a", 404, ""),
        ("laps", "b", 503, ""),
        ("pit", "c", 503, ""),
        ("laps", "d", 200, "{}"),
    )
    deliver(tmp_path, "api_responses", arrow_table("api_responses", responses))
    deliver(
        tmp_path,
        "raw_laps",
        arrow_table("raw_laps", [lap(1, 1, 1, 90), lap(1, 1, None, 91)]),
    )
    source = DataFolder(spark, str(tmp_path))
    start_lap_records(namespace, source.stream("api_responses")).awaitTermination()
    start_current_laps(namespace, source.stream("raw_laps")).awaitTermination()
    verdicts = sorted_tuples(
        namespace.table("quarantined_lap_answers"), "params", "verdict"
    )
    assert verdicts == [("b", "http_error"), ("d", "not_records")]
    assert sorted_tuples(namespace.table("quarantined_laps"), "lap_duration") == [(91,)]


def correct_laps(namespace, input_dir: Path, laps):
    deliver(input_dir, "raw_laps", arrow_table("raw_laps", laps))
    query = start_current_laps(
        namespace, DataFolder(namespace.spark, str(input_dir)).stream("raw_laps")
    )
    query.awaitTermination()
    return query


def test_corrections_batch_is_read_only_twice(namespace, tmp_path):
    for second in range(2):
        laps = [
            lap(1, 1, number, 90, received_at=at(second)) for number in (1, 2, None)
        ]
        assert correct_laps(
            namespace, tmp_path, laps
        ).lastProgress.numInputRows == 2 * len(laps)


def test_corrections_handle_empty_batches_null_keys_and_duplicates(namespace, tmp_path):
    null_key_laps = [lap(None, 1, 1, 80), lap(1, None, 1, 81), lap(1, None, 1, 81)]
    latest_lap = lap(1, 1, 1, None, received_at=at(9))
    for laps in (
        [],
        null_key_laps,
        [latest_lap, latest_lap],
        [lap(1, 1, 1, 90), lap(900, 1, 1, 91)],
    ):
        correct_laps(namespace, tmp_path, laps)
    assert sorted_tuples(
        namespace.table("live_current_laps"), "session_key", "lap_duration"
    ) == [(1, None), (900, 91)]
    assert sorted_tuples(namespace.table("quarantined_laps"), "lap_duration") == [
        (80,),
        (81,),
        (81,),
    ]


def test_corrections_are_staged_only_when_stored_laps_are_rewritten(
    namespace, tmp_path
):
    def upsert_and_count_staged_rows(*laps) -> int:
        correct_laps(namespace, tmp_path, laps)
        journal_dir = Path(urlparse(namespace.path("_merges")).path)
        return sum(
            pq.read_metadata(path).num_rows for path in journal_dir.rglob("*.parquet")
        )

    assert upsert_and_count_staged_rows(lap(1, 1, 1, 90)) == 0
    assert upsert_and_count_staged_rows(lap(900, 1, 1, 91)) == 0
    assert upsert_and_count_staged_rows(lap(1, 1, 2, 92), lap(1800, 1, 1, 93)) == 3
    assert sorted_tuples(namespace.table("live_current_laps"), "lap_duration") == [
        (90,),
        (91,),
        (92,),
        (93,),
    ]


@pytest.mark.parametrize("moment", ["before", "midway", "after"])
def test_failure_while_creating_partitions_does_not_lose_or_duplicate_laps(
    namespace, tmp_path, moment
):
    laps = [
        lap(1, 1, 1, 90),
        lap(1, 1, 1, 90),
        lap(1, 1, 2, 91),
        lap(900, 1, 1, 92),
        lap(1, None, 1, 93),
    ]
    with stopping_at("live_current_laps", moment), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        correct_laps(namespace, tmp_path, laps)
    correct_laps(namespace, tmp_path, [])
    assert sorted_tuples(namespace.table("live_current_laps"), "lap_duration") == [
        (90,),
        (91,),
        (92,),
    ]
    assert sorted_tuples(namespace.table("quarantined_laps"), "lap_duration") == [(93,)]


def test_running_leaderboard_updates_after_each_batch(spark, namespace, tmp_path):
    deliver(tmp_path, "raw_laps", arrow_table("raw_laps", []))
    query = start_leaderboard(
        namespace,
        DataFolder(spark, str(tmp_path)).stream("raw_laps"),
        every="100 milliseconds",
    )
    try:
        for car, number, order in [
            (7, 1, [7]),
            (8, 2, [8, 7]),
            (7, 3, [7, 8]),
            (9, 2, [7, 8, 9]),
        ]:
            deliver(
                tmp_path,
                "raw_laps",
                arrow_table(
                    "raw_laps", [lap(1, car, number, 90, started_at=at(number))]
                ),
            )
            query.processAllAvailable()
            assert sorted_tuples(
                namespace.table("live_leaderboard"), "position", "driver_number"
            ) == list(enumerate(order, 1))
    finally:
        query.stop()


def feed_laps(
    start_query, namespace, input_dir: Path, driver_keys, number=1, lookups=()
) -> None:
    input_dir.mkdir(exist_ok=True)
    laps = [
        lap(session, car, number, 90, started_at=at(number))
        for session, car in driver_keys
    ]
    deliver(input_dir, "raw_laps", arrow_table("raw_laps", laps))
    start_query(
        namespace,
        DataFolder(namespace.spark, str(input_dir)).stream("raw_laps"),
        *lookups,
    ).awaitTermination()


@pytest.mark.parametrize(
    "name", ["stream_lap_corrections", "stream_leaderboard", "stream_driver_stats"]
)
def test_rewritten_row_count_does_not_grow_with_history(spark, tmp_path, name):
    def count_rewritten_rows(num_sessions: int) -> int:
        stream = STREAMS[name]
        namespace = Namespace.scratch(spark)
        input_dir = tmp_path / str(num_sessions)
        driver_keys = [
            (session, car)
            for session in range(3000 - num_sessions, 3000)
            for car in (1, 2)
        ]
        sessions = table(
            spark, "raw_sessions", [race(session) for session, _ in driver_keys]
        )
        drivers = table(
            spark,
            "raw_drivers",
            [
                entry(session, car, f"{session // 20}", "Red")
                for session, car in driver_keys
            ],
        )
        lookups = [sessions, drivers] if name == "stream_driver_stats" else []
        table_dir = Path(urlparse(namespace.path(stream.table)).path)
        feed_laps(stream.start, namespace, input_dir, driver_keys, 1, lookups)
        files_before = set(table_dir.rglob("*.parquet"))
        feed_laps(stream.start, namespace, input_dir, driver_keys[-20:], 2, lookups)
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(table_dir.rglob("*.parquet")) - files_before
        )

    short_history_count, long_history_count = run_concurrently(
        spark, [partial(count_rewritten_rows, n) for n in (300, 3000)]
    )
    assert 0 < short_history_count == long_history_count


def test_large_session_is_not_fully_rewritten_by_adjacent_session_update(
    spark, namespace, tmp_path
):
    feed_laps(start_leaderboard, namespace, tmp_path, [(1, car) for car in range(2560)])
    files_before = set(namespace.table("live_leaderboard").inputFiles())
    feed_laps(start_leaderboard, namespace, tmp_path, [(2, 7)])
    assert (
        len(files_before - set(namespace.table("live_leaderboard").inputFiles()))
        == len(files_before) / 10
    )
    feed_laps(start_leaderboard, namespace, tmp_path, [(1, 2000)], number=2)
    leaders_df = namespace.table("live_leaderboard").filter(
        "session_key = 1 AND position <= 2"
    )
    assert sorted_tuples(leaders_df, "position", "driver_number") == [(1, 2000), (2, 0)]


def test_batches_clean_up_temporary_files(spark, namespace, tmp_path):
    def list_work_dirs():
        app_id = spark.sparkContext.applicationId
        return set(
            Path(urlparse(get_shared_dir(spark)).path).glob(
                f"lapwright-work-{app_id}/*"
            )
        )

    def count_journal_entries():
        return len(
            list(Path(urlparse(namespace.path("_merges")).path).rglob("_change/*"))
        )

    dirs_before, journal_sizes = list_work_dirs(), []
    for number in range(10):
        feed_laps(start_leaderboard, namespace, tmp_path, [(1, 7)], number)
        journal_sizes.append(count_journal_entries())
    assert list_work_dirs() == dirs_before
    assert journal_sizes[-1] == journal_sizes[1]


def test_stream_rejects_table_written_from_another_checkpoint(namespace, tmp_path):
    feed_laps(start_leaderboard, namespace, tmp_path / "first", [(1, 7)])
    original_path = namespace.path
    namespace.path = lambda name: original_path(
        name.replace("_streams/", "_fresh_streams/")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed_laps(start_leaderboard, namespace, tmp_path / "second", [(1, 8)])
    assert sorted_tuples(namespace.table("live_leaderboard"), "driver_number") == [(7,)]
