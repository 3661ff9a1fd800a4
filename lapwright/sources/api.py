"""Timing API sources, which map a DataFrame of requests to a DataFrame of responses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    schema_of_variant,
    when,
)
from pyspark.sql.types import StructType

from lapwright.functions import payloads
from lapwright.operators.rows import first_per_key
from lapwright.schemas import REQUEST_KEY


class ApiSource(Protocol):
    """A source of API responses, either live or recorded."""

    @property
    def chunk_requests(self) -> int:
        """The number of requests per service that are committed together, and so may be repeated after an interruption."""

    def services(self, spark: SparkSession) -> DataFrame:
        """Return the distinct `base_url` values, one per racing series."""

    def fetch(self, requests: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        """Add response_id, fetched_at, status and body to `requests`, which must be distinct and target `endpoints`."""


@dataclass(frozen=True)
class RecordedApi:
    """Replays a response log, returning the latest attempt for each request or a 404 if none was recorded."""

    responses: DataFrame

    @property
    def chunk_requests(self) -> int:
        """A large chunk size, since replayed requests are cheap and each chunk scans the whole log."""
        return 100_000

    def services(self, spark: SparkSession) -> DataFrame:
        return self.responses.select("base_url").distinct()

    def fetch(self, requests: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        latest_responses = latest_attempts(
            self.responses.filter(col("endpoint").isin(*endpoints))
        )
        status = when(col("response_id").isNull(), 404).otherwise(col("status"))
        # Force a sort-merge join: bodies are far larger than their size on disk, so they must not be broadcast.
        # The join key is unique on both sides, so there is no skew and the sorted bodies are not shuffled again.
        return requests.join(
            latest_responses.hint("shuffle_merge"), REQUEST_KEY, "left"
        ).withColumn("status", status)


def latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the most recent attempt for each request."""
    return first_per_key(
        responses, REQUEST_KEY, [desc("fetched_at"), desc("response_id")]
    )


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add each response's validation result (`verdict`) and record count (`records`, null for a failure)."""
    status, body = col("status"), col("body")
    record_count = when(status == 404, 0).when(
        status < 400, payloads.record_count(body)
    )
    # Using explode evaluates the count once; a plain expression would be inlined into every downstream filter.
    counted_df = responses.withColumn("records", explode(array(record_count)))
    return counted_df.withColumn(
        "verdict", payloads.verdict(status, body, col("records"))
    )


def is_valid_response() -> Column:
    """Return a predicate matching responses whose `verdict` allows them to be loaded."""
    return col("verdict").isin(payloads.VALID_STATUSES)


def filter_nonempty_responses(responses: DataFrame) -> DataFrame:
    """Filter the output of `with_verdict` to responses with at least one record."""
    return responses.filter(col("records") > 0)


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Filter the output of `with_verdict` to invalid responses, selecting the columns needed to debug them."""
    return responses.filter(~is_valid_response()).select(
        "response_id", *REQUEST_KEY, "fetched_at", "status", "body", "verdict"
    )


def parse_records(
    responses: DataFrame, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Explode the output of `with_verdict` into one row per record, with `keep_cols` followed by the `schema` columns.

    `keep_cols` may include `record_index`, the record's position in its response. Each parsed column
    is named after its field, with underscores added on a name collision.
    """
    exploded_records = posexplode(
        payloads.parse_text_records(col("body"), schema.names)
    ).alias("record_index", "_record")
    return (
        filter_nonempty_responses(responses)
        .select("*", exploded_records)
        .select(*keep_cols, *payloads.members(col("_record"), schema, keep_cols))
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Infer the type and count non-null and missing values per endpoint and top-level field in `with_verdict` output.

    A field is `long`, `double`, `boolean`, `array` or `object` if all its values are; a mix of longs
    and doubles widens to `double`. Anything else, including an all-null field, falls back to `string`.
    """
    records = filter_nonempty_responses(responses).select(
        "endpoint",
        explode(
            payloads.parse_variant_records(responses.sparkSession, col("body"))
        ).alias("record"),
    )
    fields = records.select(
        "endpoint", posexplode_outer("record").alias("place", "field_name", "value")
    )
    # Count each record once: at its first field, or at the null row emitted for an empty record.
    type_counts = fields.groupBy(
        "endpoint", "field_name", schema_of_variant("value").alias("sql_type")
    ).agg(
        count("*").alias("values"),
        count_if(coalesce("place", lit(0)) == 0).alias("records"),
    )
    sql_type = col("sql_type")
    # An integer is parsed as a decimal only if it overflows a bigint; "1.0" is a low-precision decimal.
    inferred_type = (
        when(sql_type.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"), "long")
        .when(sql_type.rlike("^(DECIMAL|DOUBLE)"), "double")
        .when(sql_type != "VOID", lower(regexp_extract(sql_type, "^[A-Z]+", 0)))
    )
    field_stats = type_counts.groupBy("endpoint", "field_name").agg(
        when(F.min(inferred_type) == F.max(inferred_type), F.min(inferred_type))
        .when(bool_and(inferred_type.isin("long", "double")), "double")
        .otherwise("string")
        .alias("field_type"),
        F.sum(when(inferred_type.isNotNull(), col("values")).otherwise(0)).alias(
            "filled"
        ),
        F.sum("records").alias("records"),
    )
    missing_count = F.sum("records").over(Window.partitionBy("endpoint")) - col(
        "filled"
    )
    return (
        field_stats.withColumn("missing", missing_count)
        .drop("records")
        .filter(col("field_name").isNotNull())
    )
