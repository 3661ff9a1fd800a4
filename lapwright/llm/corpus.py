"""Helpers for reading documents and joining results back to them with minimal shuffling of text."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, count, lit

from lapwright.session import materialize_with_metrics
from lapwright.sources import files
from lapwright.sources.folder import DataFolder

BROADCAST_THRESHOLD_BYTES = 32 << 20

_ONE_SPLIT_BYTES = 64 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning across all cores only if it consists of a few small files."""
    docs = DataFolder(spark, data_dir).read_all_columns("documents")
    parallelism = spark.sparkContext.defaultParallelism
    paths = docs.inputFiles()
    if (
        len(paths) <= parallelism // 2
        and sum(files.size(spark, unquote(path)) for path in paths) <= _ONE_SPLIT_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("long")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and null-filled `text`, so other input columns cannot collide with intermediate ones."""
    return docs.select(document_id().alias("doc_id"), text_or_empty().alias("text"))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once. Existing columns with the same names are replaced."""
    temp_name = get_unused_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def make_arrow_udf(
    func: Callable[[Iterator], Iterator], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an iterator Arrow UDF. It must produce one output row per input row.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating the call and evaluating it twice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return arrow_udf(process_batches, return_type).asNondeterministic()


def store(df: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` to shared storage and collect `metrics`, always including the row count as `rows`.

    Upstream shuffle files are deleted immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_metrics(df, rows=count("*"), **metrics)
    finally:
        # With concurrent calls, only the one that enabled the setting may restore it.
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within `BROADCAST_THRESHOLD_BYTES`. Larger inputs are left to shuffle."""
    return broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


def filter_by_doc_ids(
    docs: DataFrame, ids_df: DataFrame, num_ids: int, how: str = "semi"
) -> DataFrame:
    """Keep rows whose `doc_id` is in `ids_df`, or drop them with "anti". `num_ids` decides whether to broadcast."""
    join_key = get_unused_column_name(docs)
    keys_df = broadcast_if_small(
        ids_df.select(col("doc_id").alias(join_key)), 32 * num_ids
    )
    return docs.join(keys_df, document_id() == col(join_key), how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
