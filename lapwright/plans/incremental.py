"""Incremental updates to stored tables, as an alternative to a full rebuild."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null, first_per_key
from lapwright.plans.bronze import report_failures
from lapwright.plans.gold import DRIVER_COLUMNS, driver_stats, with_race_attributes
from lapwright.plans.silver import clean_sessions
from lapwright.plans.totals import TOTALS_SCHEMA, lap_totals, merge_totals
from lapwright.schemas import (
    BOOLEAN,
    BRONZE_LAPS,
    BRONZE_WEATHER,
    CAR_KEY,
    LAP_KEY,
    SESSION_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from lapwright.session import materialize, run_concurrently, work_scope
from lapwright.sources.api import with_verdict, latest_attempts, parse_records
from lapwright.sources.folder import DataFolder, repartition_small_scan
from lapwright.sources.namespace import Namespace
from lapwright.sources.updates import MergeTable, car_block
from lapwright.timing import get_latest_laps, timed, with_roster

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_CAR_TOTALS_SCHEMA = columns(
    *(BRONZE_LAPS[name] for name in CAR_KEY), *TOTALS_SCHEMA, last_received_at=TIMESTAMP
)
_LAP_VALUE_COLUMNS = [name for name in BRONZE_LAPS.names if name not in LAP_KEY]


@work_scope()
def update_driver_stats(
    namespace: Namespace,
    laps: DataFrame,
    drivers: DataFrame,
    silver_sessions: DataFrame,
    until: datetime,
) -> DataFrame:
    """Merge laps received from the previous watermark up to `until` (exclusive), and return `merged_driver_stats`.

    `until` becomes the new watermark, so every lap received before it must already have landed. The table then
    matches a `gold_driver_stats` rebuilt from those laps, plus each row's `last_received_at`.

    The state is one row of totals per session and car, committed atomically with the watermark. Session and roster
    attributes are joined again on every run, so they may arrive late or be corrected. Processed laps are never
    reread, and only the changed partitions of the statistics are rewritten.
    """
    received_at = col("received_at")
    max_received_at = F.max("last_received_at").alias("last_received_at")
    totals_table = MergeTable(
        namespace, "merged_car_totals", _CAR_TOTALS_SCHEMA, car_block()
    )
    watermark = totals_table.last_change_id()
    next_watermark = (until.astimezone(timezone.utc) - _EPOCH) // timedelta(
        microseconds=1
    )
    unprocessed_laps = (
        laps
        if watermark is None
        else laps.filter(received_at >= timestamp_micros(lit(watermark)))
    )
    batch_laps = timed(
        unprocessed_laps.filter(received_at < timestamp_micros(lit(next_watermark)))
    )
    batch_totals, partitions = totals_table.prepare(
        lap_totals(batch_laps, CAR_KEY, F.max(received_at).alias("last_received_at"))
    )
    totals_table.merge(
        partitions,
        lambda existing_df: merge_totals(
            existing_df.unionByName(batch_totals), CAR_KEY, max_received_at
        ),
        next_watermark,
    )

    enriched_totals = with_roster(
        with_race_attributes(totals_table.read(), silver_sessions),
        drivers,
        *DRIVER_COLUMNS,
    )
    updated_stats = driver_stats(
        enriched_totals,
        last_received_at=max_received_at,
        first_session=F.min("session_key"),
    )
    stats_table = MergeTable(
        namespace, "merged_driver_stats", updated_stats.schema, key="first_session"
    )
    stats_table.synchronize(updated_stats)
    return stats_table.read().drop("first_session")


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    initial_cutoff: datetime = datetime(2024, 8, 14, 12, 30, tzinfo=timezone.utc),
) -> DataFrame:
    """Store the driver statistics as of `initial_cutoff`, merge in all later laps, and flag the refreshed rows."""
    namespace = Namespace.scratch(spark)
    folder = DataFolder(spark, data_dir)
    sessions = clean_sessions(folder.sessions, folder.meetings)
    update_driver_stats(
        namespace, folder.laps, folder.drivers, sessions, until=initial_cutoff
    )
    (max_received_micros,) = folder.laps.agg(unix_micros(F.max("received_at"))).first()
    final_cutoff = _EPOCH + timedelta(microseconds=(max_received_micros or 0) + 1)
    stats = update_driver_stats(
        namespace, folder.laps, folder.drivers, sessions, until=final_cutoff
    )
    return stats.withColumn(
        "refreshed", col("last_received_at") >= initial_cutoff
    ).drop("last_received_at")


def _lap_table(namespace: Namespace) -> MergeTable:
    return MergeTable(
        namespace,
        "merged_laps",
        columns(*BRONZE_LAPS, merge_action=STRING),
        car_block(),
    )


def store_laps(namespace: Namespace, laps: DataFrame) -> None:
    """Initialize `merged_laps` with the latest version of each lap. Rows with null keys are quarantined."""
    # The dropped columns would only break ties between versions whose stored values are identical.
    versions = laps.select(*BRONZE_LAPS.names, "received_at")
    latest_laps = get_latest_laps(versions, BRONZE_LAPS).withColumn(
        "merge_action", lit("unchanged")
    )
    run_concurrently(
        namespace.spark,
        [
            partial(_lap_table(namespace).overwrite, latest_laps),
            partial(
                namespace.replace,
                "quarantined_stored_laps",
                laps.filter(~all_not_null(LAP_KEY)),
            ),
        ],
    )


@work_scope()
def upsert_laps(namespace: Namespace, responses: DataFrame) -> DataFrame:
    """Upsert the latest fetched version of each lap into `merged_laps`, and return that table.

    A fetched lap replaces the entire stored row, and nothing is deleted. `merge_action` records how a
    lap last changed: `inserted`, `updated`, or `unchanged` since the initial load.
    """
    table = _lap_table(namespace)
    lap_responses = with_verdict(responses.filter(col("endpoint") == "laps"))
    arrival_order_cols = ["fetched_at", "response_id", "record_index"]
    parsed_laps = parse_records(lap_responses, BRONZE_LAPS, *arrival_order_cols)
    records, partitions = table.prepare(
        parsed_laps.withColumn("keyed", all_not_null(LAP_KEY)), split_by="keyed"
    )
    namespace.replace(
        "quarantined_fetched_laps", records.filter("NOT keyed").drop("keyed")
    )
    latest_laps = first_per_key(
        records.filter("keyed"), LAP_KEY, [desc(name) for name in arrival_order_cols]
    )

    def apply_upserts(existing_df: DataFrame) -> DataFrame:
        old, new = col("old"), col("new")
        joined_df = existing_df.select(
            *LAP_KEY, "merge_action", struct(*_LAP_VALUE_COLUMNS).alias("old")
        ).join(
            latest_laps.select(*LAP_KEY, struct(*_LAP_VALUE_COLUMNS).alias("new")),
            LAP_KEY,
            "full",
        )
        merge_action = (
            when(old.isNull(), "inserted")
            .when(old != new, "updated")
            .otherwise(col("merge_action"))
        )
        value_cols = [
            coalesce(new, old)[name].alias(name) for name in _LAP_VALUE_COLUMNS
        ]
        return joined_df.select(
            *LAP_KEY, *value_cols, merge_action.alias("merge_action")
        )

    table.merge(partitions, apply_upserts)
    return table.read()


def laps_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw laps, then upsert every lap from the recorded API responses."""
    namespace = Namespace.scratch(spark)
    folder = DataFolder(spark, data_dir)
    store_laps(namespace, folder.laps)
    return upsert_laps(
        namespace, repartition_small_scan(folder.responses, ["response_id"])
    )


def _weather_table(namespace: Namespace) -> MergeTable:
    return MergeTable(
        namespace, "merged_weather", columns(*BRONZE_WEATHER, reloaded=BOOLEAN)
    )


def store_weather(namespace: Namespace, weather: DataFrame) -> None:
    """Initialize `merged_weather` with all readings."""
    _weather_table(namespace).overwrite(weather.withColumn("reloaded", lit(False)))


@work_scope()
def reload_weather(namespace: Namespace, responses: DataFrame) -> DataFrame:
    """Replace the readings of refetched sessions, and return `merged_weather`.

    Only the latest response to each request is used. An empty or failed response deletes nothing.
    """
    latest_responses = materialize(
        with_verdict(latest_attempts(responses.filter(col("endpoint") == "weather")))
    )
    report_failures(namespace, latest_responses)
    table = _weather_table(namespace)
    readings, partitions = table.prepare(
        parse_records(latest_responses, BRONZE_WEATHER).filter(
            all_not_null(SESSION_KEY)
        )
    )

    def replace_sessions(existing_df: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(
            existing_df,
            readings.select(*SESSION_KEY).distinct(),
            SESSION_KEY,
            "left_anti",
        )
        return unchanged_df.unionByName(readings.withColumn("reloaded", lit(True)))

    table.merge(partitions, replace_sessions)
    return table.read()


def weather_session_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw weather, then replace the sessions that the recorded API has readings for."""
    namespace = Namespace.scratch(spark)
    folder = DataFolder(spark, data_dir)
    store_weather(namespace, folder.weather)
    return reload_weather(namespace, folder.responses)
