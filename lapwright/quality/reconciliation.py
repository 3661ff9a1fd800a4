"""Reconciliation of stored tables against the API, showing the rows a refresh would keep, add and remove."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from lapwright.operators.rows import alias_columns, union_all
from lapwright.plans.bronze import BRONZE_TABLES, parse_bronze_records, report_failures
from lapwright.plans.landing import fetch_responses
from lapwright.session import materialize, run_concurrently, work_scope
from lapwright.sources.api import ApiSource, RecordedApi
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace


def compare_row_counts(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in `stored` and `fetched`. The comparison is null-safe."""
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        fetched.withColumn("is_stored", lit(False))
    )
    counts = count_if("is_stored").alias("stored"), count_if(~col("is_stored")).alias(
        "fetched"
    )
    return combined.groupBy(*stored.columns).agg(*counts)


def classify_row_changes(row_counts: DataFrame) -> DataFrame:
    """Unpivot `compare_row_counts` output into `copies` per row and `change`: `kept`, `added_to` or `lost_from`."""
    stored = col("stored")
    fetched = col("fetched")
    change_counts = alias_columns(
        {
            "kept": least(stored, fetched),
            "added_to": fetched - stored,
            "lost_from": stored - fetched,
        }
    )
    return row_counts.unpivot(
        row_counts.drop("stored", "fetched").columns, change_counts, "change", "copies"
    ).filter("copies > 0")


def summarize_changes(
    row_counts: DataFrame, key: str, *group_columns: str
) -> DataFrame:
    """Aggregate `compare_row_counts` output by `group_columns` and `key`. An updated row counts as both added and lost."""
    stored = F.sum("stored")
    fetched = F.sum("fetched")
    matched = F.sum(least("stored", "fetched"))
    is_unchanged = (stored == matched) & (fetched == matched)
    outcome = (
        when(stored == 0, "new")
        .when(fetched == 0, "gone")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return row_counts.groupBy(*group_columns, col(key).alias("entity_key")).agg(
        stored.alias("stored_rows"),
        fetched.alias("fetched_rows"),
        matched.alias("kept_rows"),
        (fetched - matched).alias("added_rows"),
        (stored - matched).alias("lost_rows"),
        outcome.alias("outcome"),
    )


@work_scope()
def reconcile(review: Namespace, stored: DataFolder, source: ApiSource) -> DataFrame:
    """Compare the six stored tables with the current data from `source`, by meeting or session, without modifying them.

    Writes the summary, the failed requests, and each table's `added_to_` and `lost_from_` diff tables to `review`.
    A diff table holds each distinct row once, with its count in `copies`.
    """
    responses = fetch_responses(review, source)
    report_failures(review, responses)

    def diff_table(endpoint: str) -> tuple[str, DataFrame]:
        bronze_name, schema = BRONZE_TABLES[endpoint]
        table_name = bronze_name.replace("bronze_", "raw_")
        inputs = (
            df.select(*schema.names)
            for df in (
                stored.read(table_name),
                parse_bronze_records(responses, endpoint),
            )
        )
        return table_name, materialize(
            classify_row_changes(compare_row_counts(*inputs)), split_by="change"
        )

    def select_row_counts(table_name: str, diff: DataFrame) -> DataFrame:
        return diff.select(
            lit(table_name).alias("table_name"),
            col("meeting_key" if table_name == "raw_meetings" else "session_key").alias(
                "key"
            ),
            when(col("change") == "added_to", 0)
            .otherwise(col("copies"))
            .alias("stored"),
            when(col("change") == "lost_from", 0)
            .otherwise(col("copies"))
            .alias("fetched"),
        )

    table_diffs = run_concurrently(
        review.spark, [partial(diff_table, endpoint) for endpoint in BRONZE_TABLES]
    )
    row_counts = union_all(
        select_row_counts(table_name, diff) for table_name, diff in table_diffs
    )
    # Write the summary first, because the review tables take over the files backing `table_diffs`.
    summary = review.store(
        "reconciliation", summarize_changes(row_counts, "key", "table_name")
    )
    run_concurrently(
        review.spark,
        [
            partial(
                review.adopt, f"{change_type}_{table_name}", diff, "change", change_type
            )
            for table_name, diff in table_diffs
            for change_type in ("added_to", "lost_from")
        ],
    )
    return summary


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a refresh from the recorded API would keep, add and remove, per raw table and session."""
    folder = DataFolder(spark, data_dir)
    return reconcile(Namespace.scratch(spark), folder, RecordedApi(folder.responses))
