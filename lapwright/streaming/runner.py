"""Helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import create_literal_df
from lapwright.schemas import SESSION_KEY
from lapwright.session import work_scope
from lapwright.sources import files
from lapwright.sources.namespace import Namespace


def start(
    namespace: Namespace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, resuming from the checkpoint for the table `name`.

    `every` is the trigger interval, such as "30 seconds". If set, the query runs until stopped; otherwise it
    processes the available data and terminates. Batch IDs are only meaningful within one checkpoint, so a query
    whose checkpoint was lost fails before modifying the table.
    """

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        table_path = namespace.path(name)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if files.find_file_suffix(spark, table_path, "_fed-by-") not in (
            None,
            query_id,
        ):
            raise RuntimeError(
                f"{name} was fed from another checkpoint; restore that or use a new namespace"
            )
        files.touch(spark, f"{table_path}/_fed-by-{query_id}")
        with work_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(validate_and_process_batch).option(
        "checkpointLocation", namespace.path(f"_streams/{name}")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema, for inferring downstream schemas."""
    return create_literal_df(stream_df.sparkSession, [], stream_df.schema)


def filter_to_batch_sessions(batch_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Filter a stored lookup table to the sessions in a batch, to avoid shuffling rows that cannot match."""
    return lookup_join(
        lookup_df, batch_df.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi"
    )
