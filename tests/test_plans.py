"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import io
import re
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql.functions import col, lag, shiftright, spark_partition_id, when

from lapwright.jobs import discover_jobs
from lapwright.operators.joins import lookup_join
from lapwright.operators.running import (
    position,
    with_lookback_columns,
    with_running_columns,
    with_running_columns_by_bucket,
)
from lapwright.plans.gold import build_driver_stats
from lapwright.sources.folder import DataFolder
from lapwright.timing import get_latest_laps, deduplicate_roster


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.fixture
def hot_rows(spark):
    """A DataFrame with a third of its rows on one hot key, with AQE thresholds lowered so it counts as skewed."""
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with configured(spark, skew_settings):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
        yield spark.range(90_000, numPartitions=16).withColumn("key", key)


def largest_partition_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_join_splits_hot_key_unlike_plain_join(hot_rows):
    key_counts = hot_rows.groupBy("key").count()
    assert largest_partition_share(hot_rows.join(key_counts, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(hot_rows, key_counts, ["key"])) < 0.1


def test_chained_lookup_joins_on_same_key_avoid_skew(hot_rows):
    key_counts = hot_rows.groupBy("key").count()
    labelled_counts = lookup_join(
        key_counts, key_counts.withColumnRenamed("count", "label"), ["key"]
    )
    joined_df = lookup_join(hot_rows, key_counts.select("key"), ["key"], "inner")
    assert (
        largest_partition_share(
            lookup_join(joined_df, labelled_counts, ["key"], "inner")
        )
        < 0.1
    )


def test_lookback_distributes_hot_key_across_partitions(hot_rows):
    lagged_df = with_lookback_columns(
        hot_rows, ["key"], "id", 3, lambda window: {"before": lag("id").over(window)}
    )
    assert largest_partition_share(lagged_df) < 0.15


def test_ranking_distributes_hot_key_across_partitions(hot_rows):
    assert (
        largest_partition_share(
            with_running_columns(hot_rows, ["key"], ["id"], place=position())
        )
        < 0.15
    )


@pytest.mark.parametrize(
    "name",
    [
        "race_laps",
        "season_top_drivers",
        "lap_anomalies",
        "lap_positions",
        "laps_with_weather",
        "undercut_attempts",
        "teammate_comparison",
        "payload_schema_inference",
        "weather_pace_correlation",
    ],
)
def test_jobs_avoid_python_udfs_and_nested_loop_joins(spark, small_dir, name):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        explain_plan(discover_jobs()[name](spark, small_dir)),
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = explain_plan(
        build_driver_stats(DataFolder(spark, small_dir)).where("year = 2024")
    )
    pushed_filters, read_schema = (
        " ".join(re.findall(f"{field}: .*", plan))
        for field in ("PushedFilters", "ReadSchema")
    )
    assert "EqualTo(session_type,Race)" in pushed_filters
    assert "EqualTo(year,2024)" in pushed_filters
    assert not re.search("started_at|trap_speed|received_at|date_start", read_schema)


def test_deduplication_and_top_n_apply_partial_limit_before_shuffle(spark, small_dir):
    data = DataFolder(spark, small_dir)
    assert "1, Partial" in explain_plan(get_latest_laps(data.laps))
    assert "1, Partial" in explain_plan(deduplicate_roster(data.drivers))
    assert "3, Partial" in explain_plan(
        discover_jobs()["session_fastest_laps"](spark, small_dir)
    )


def test_reused_laps_are_scanned_and_deduplicated_once(spark, small_dir):
    anomalies = discover_jobs()["lap_anomalies"](spark, small_dir)
    anomalies.collect()
    assert re.search(r"ReusedExchange .*\nOutput.*received_at", explain_plan(anomalies))
    # This job's two branches have different filters and cannot reuse an exchange, so both read one materialized copy.
    assert "raw_laps" not in explain_plan(
        discover_jobs()["representative_laps"](spark, small_dir)
    )


def test_bucketed_ranking_distributes_hot_key_across_partitions(hot_rows):
    ranked_df = with_running_columns_by_bucket(
        hot_rows, ["key"], shiftright("id", 10), ["id"], place=position()
    )
    assert largest_partition_share(ranked_df) < 0.15


@pytest.mark.parametrize(
    "name",
    ["lap_positions", "stint_degradation", "lap_arrival_delay", "undercut_attempts"],
)
def test_ordered_lap_jobs_avoid_materialization_and_range_partitioning(
    spark, small_dir, name
):
    result = discover_jobs()[name](spark, small_dir)
    assert all("/raw_" in path for path in result.inputFiles())
    assert "rangepartitioning" not in explain_plan(result)


def test_preview_does_not_scan_raw_laps(spark, small_dir):
    assert not any(
        "raw_laps" in path
        for path in discover_jobs()["lap_preview"](spark, small_dir).inputFiles()
    )


def test_lookup_join_pushes_join_key_filters_to_both_scans(spark, small_dir):
    data = DataFolder(spark, small_dir)
    joined_df = lookup_join(
        data.laps, data.sessions.where("session_key = 9000"), ["session_key"], "inner"
    )
    assert explain_plan(joined_df).count("EqualTo(session_key,9000)") == 2
