"""Join the pit stop stream to the lap stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from lapwright.functions.times import seconds_between, time_bucket
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null, union_all
from lapwright.schemas import CAR_KEY, LAP_KEY
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace
from lapwright.sources.updates import MergeTable, car_block
from lapwright.streaming.runner import start


def start_out_lap_pairs(
    namespace: Namespace,
    pit_stops: DataFrame,
    laps: DataFrame,
    within_seconds: int = 60,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_out_lap_pairs`, joining each pit stop to out-laps that start up to `within_seconds` after pit entry.

    A stop appears immediately with null out-lap columns and is updated however late its out-lap arrives.
    A stream-stream outer join could do neither, since it requires a watermark.
    """
    pit_entries = pit_stops.filter(all_not_null([*CAR_KEY, "entered_at"])).select(
        *CAR_KEY, "entered_at"
    )
    out_laps = laps.filter(
        col("is_pit_out_lap") & all_not_null([*LAP_KEY, "started_at"])
    ).select(
        *CAR_KEY,
        col("lap_number").alias("out_lap_number"),
        col("started_at").alias("out_lap_started_at"),
    )
    event_stream = union_all([pit_entries, out_laps])
    events_table = MergeTable(
        namespace, "live_pit_lane_events", event_stream.schema, car_block()
    )
    pairs_table = MergeTable(
        namespace, "live_out_lap_pairs", event_stream.schema, car_block()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events, partitions = events_table.prepare(batch_df)
        events_table.merge(
            partitions,
            lambda existing_df: existing_df.unionByName(new_events).distinct(),
            batch_id,
        )
        affected_car_events = lookup_join(
            events_table.read(partitions),
            new_events.select(*CAR_KEY).distinct(),
            CAR_KEY,
            "left_semi",
        )
        pairs_table.upsert(
            _join_stops_to_out_laps(affected_car_events, within_seconds),
            CAR_KEY,
            batch_id,
        )

    return start(namespace, "live_out_lap_pairs", event_stream, process_batch, every)


def _join_stops_to_out_laps(events: DataFrame, within_seconds: int) -> DataFrame:
    """Range join on car and time bucket. An out-lap can match a stop in the same bucket or the previous one."""
    entered_at = col("entered_at")
    exited_at = col("out_lap_started_at")
    pit_entries = events.filter(entered_at.isNotNull()).select(
        *CAR_KEY, entered_at, time_bucket(entered_at, within_seconds).alias("cell")
    )
    exit_bucket = time_bucket(exited_at, within_seconds)
    out_laps = events.filter(exited_at.isNotNull()).select(
        *CAR_KEY,
        "out_lap_number",
        exited_at,
        explode(array(exit_bucket - 1, exit_bucket)).alias("cell"),
    )
    is_within_window = seconds_between(entered_at, exited_at).between(0, within_seconds)
    return lookup_join(
        pit_entries, out_laps, [*CAR_KEY, "cell"], condition=is_within_window
    ).drop("cell")


def stream_pit_out_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw pit stops and laps, pairing each stop with the out-lap that follows it."""
    namespace = Namespace.scratch(spark)
    source = DataFolder(spark, data_dir)
    start_out_lap_pairs(
        namespace, source.stream("raw_pit_stops"), source.stream("raw_laps")
    ).awaitTermination()
    return namespace.table("live_out_lap_pairs").drop("part")
