"""End-to-end pipeline refresh, from API ingestion to the gold tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwright.operators.rows import create_literal_df
from lapwright.plans.bronze import BRONZE_TABLES, IngestionFailed, refresh_bronze
from lapwright.plans.gold import ROW_COUNTS_SCHEMA, refresh_gold
from lapwright.plans.landing import SEASONS
from lapwright.plans.silver import refresh_silver
from lapwright.sources.api import ApiSource, RecordedApi
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace

TABLES = (
    *(table for table, _ in BRONZE_TABLES.values()),
    "silver_sessions",
    "silver_laps",
    "gold_driver_stats",
    "gold_circuit_stats",
    "gold_constructor_performance",
)


def refresh_all(
    namespace: Namespace,
    source: ApiSource,
    seasons: Sequence[int] = SEASONS,
    *,
    resume: bool = False,
) -> dict[str, int]:
    """Rebuild all eleven tables and return the row count of each.

    All API responses are validated before any of these tables is written, so `IngestionFailed` leaves
    them unchanged. Each layer reads the previous layer's stored tables and every write is a full
    overwrite, so an interrupted run can be recovered by rerunning it.
    """
    row_counts = {}
    for load in refresh_bronze(namespace, source, seasons, resume=resume):
        kept_existing_table = load.outcome == "skipped" and namespace.has(
            load.table_name
        )
        row_counts[load.table_name] = (
            namespace.table(load.table_name).count()
            if kept_existing_table
            else load.row_count
        )
    row_counts |= {
        counts.table_name: counts.rows_written for counts in refresh_silver(namespace)
    }
    row_counts |= refresh_gold(namespace)
    return {table: row_counts[table] for table in TABLES}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the recorded API in a new namespace. Row counts are null if ingestion fails."""
    try:
        row_counts = refresh_all(
            Namespace.scratch(spark), RecordedApi(DataFolder(spark, data_dir).responses)
        )
    except IngestionFailed:
        row_counts = dict.fromkeys(TABLES)
    return create_literal_df(spark, row_counts.items(), ROW_COUNTS_SCHEMA)
