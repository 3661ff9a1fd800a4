"""Streaming lap queries: parse API responses, clean laps and keep the latest version of each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lapwright.operators.rows import all_not_null
from lapwright.plans.silver import clean_sessions, enrich_laps, filter_valid_laps
from lapwright.schemas import (
    BIGINT,
    BRONZE_LAPS,
    CAR_KEY,
    INT,
    LAP_KEY,
    RAW_LAPS,
    columns,
)
from lapwright.session import run_concurrently
from lapwright.sources.api import get_failed_responses, with_verdict, parse_records
from lapwright.sources.folder import DataFolder, repartition_small_scan
from lapwright.sources.namespace import Namespace
from lapwright.sources.updates import BatchTable, MergeTable, car_block
from lapwright.streaming.runner import filter_to_batch_sessions, empty_batch, start
from lapwright.timing import get_latest_laps, deduplicate_roster


def start_lap_records(
    namespace: Namespace, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the records of each lap response to `live_lap_records`, and quarantine failed responses."""
    lineage_schema = columns(response_id=BIGINT, record_index=INT)
    records_table = BatchTable(
        namespace, "live_lap_records", columns(*lineage_schema, *BRONZE_LAPS)
    )
    quarantine_table = BatchTable(
        namespace,
        "quarantined_lap_answers",
        get_failed_responses(with_verdict(responses)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = with_verdict(repartition_small_scan(batch_df, ["response_id"]))
        outputs = {
            records_table: parse_records(
                classified_df, BRONZE_LAPS, *lineage_schema.names
            ),
            quarantine_table: get_failed_responses(classified_df),
        }
        run_concurrently(
            batch_df.sparkSession,
            [partial(table.append, df, batch_id) for table, df in outputs.items()],
        )

    return start(
        namespace,
        "live_lap_records",
        responses.filter(col("endpoint") == "laps"),
        process_batch,
        every,
    )


def start_silver_laps(
    namespace: Namespace,
    laps: DataFrame,
    drivers: DataFrame,
    silver_sessions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming laps to `live_silver_laps`, cleaned and enriched as in a batch refresh.

    The lookup tables' file listings are fixed at startup, so restart the query after refreshing them.
    """

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        roster = deduplicate_roster(filter_to_batch_sessions(batch_df, drivers))
        return filter_valid_laps(
            enrich_laps(
                repartition_small_scan(batch_df, CAR_KEY),
                roster,
                filter_to_batch_sessions(batch_df, silver_sessions),
            )
        )

    silver_table = BatchTable(
        namespace, "live_silver_laps", clean_batch(empty_batch(laps)).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_table.append(clean_batch(batch_df), batch_id)

    return start(namespace, "live_silver_laps", laps, process_batch, every)


def start_current_laps(
    namespace: Namespace, laps: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the last received version of each lap into `live_current_laps`, and quarantine rows with null keys."""
    current_table = MergeTable(namespace, "live_current_laps", RAW_LAPS, car_block())
    quarantine_table = BatchTable(namespace, "quarantined_laps", RAW_LAPS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = current_table.parts_of(
            batch_df,
            LAP_KEY,
            set_aside=partial(quarantine_table.append, batch_id=batch_id),
        )
        valid_df = batch_df.filter(all_not_null(LAP_KEY))
        current_table.merge(
            partitions,
            lambda existing_df: get_latest_laps(existing_df.unionByName(valid_df)),
            batch_id,
            repeatable=True,
        )

    return start(
        namespace,
        "live_current_laps",
        laps.select(*RAW_LAPS.names),
        process_batch,
        every,
    )


def stream_bronze_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded API responses into a table of lap records, writing each exactly once."""
    namespace = Namespace.scratch(spark)
    start_lap_records(
        namespace, DataFolder(spark, data_dir).stream("api_responses")
    ).awaitTermination()
    return namespace.table("live_lap_records").drop("batch_id")


def stream_silver_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw laps into a silver table, enriched with the static roster and session data."""
    namespace = Namespace.scratch(spark)
    source = DataFolder(spark, data_dir)
    sessions = clean_sessions(source.sessions, source.meetings)
    start_silver_laps(
        namespace, source.stream("raw_laps"), source.drivers, sessions
    ).awaitTermination()
    return namespace.table("live_silver_laps").drop("batch_id")


def stream_lap_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw laps into a table holding the latest version of each lap."""
    namespace = Namespace.scratch(spark)
    start_current_laps(
        namespace, DataFolder(spark, data_dir).stream("raw_laps")
    ).awaitTermination()
    return namespace.table("live_current_laps").drop("part")
