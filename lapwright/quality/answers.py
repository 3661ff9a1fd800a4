"""API response audits: validation, schema inference and schema drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    col,
    concat,
    explode,
    flatten,
    lit,
    map_keys,
    transform,
    when,
)

from lapwright.functions.payloads import parse_variant_records
from lapwright.operators.running import previous, with_running_columns
from lapwright.session import materialize
from lapwright.sources.api import (
    get_failed_responses,
    profile_fields,
    is_valid_response,
    with_verdict,
    latest_attempts,
    filter_nonempty_responses,
)
from lapwright.sources.folder import DataFolder, repartition_small_scan
from lapwright.sources.namespace import Namespace


def validate_responses(namespace: Namespace, responses: DataFrame) -> DataFrame:
    """Validate every response, write failures to `quarantined_responses`, and flag each request's latest attempt."""
    # Keep the body only for failures, so each body is parsed once and valid bodies are never shuffled.
    validated = materialize(
        with_verdict(responses).withColumn(
            "body", when(~is_valid_response(), col("body"))
        )
    )
    namespace.replace("quarantined_responses", get_failed_responses(validated))
    latest = latest_attempts(validated).select(
        "response_id", lit(True).alias("is_last")
    )
    flagged = validated.join(latest, "response_id", "left")
    return flagged.select(
        "response_id", "verdict", "records", col("is_last").isNotNull().alias("is_last")
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the fields added or dropped between consecutive non-empty responses from the same endpoint."""
    endpoint_key = ["base_url", "endpoint"]
    records = parse_variant_records(responses.sparkSession, col("body"))
    field_names = array_distinct(flatten(transform(records, map_keys)))
    nonempty_responses = filter_nonempty_responses(with_verdict(responses))
    response_schemas = materialize(
        nonempty_responses.select(
            *endpoint_key, "fetched_at", "response_id", field_names.alias("fields")
        )
    )
    with_previous = with_running_columns(
        response_schemas,
        endpoint_key,
        ["fetched_at", "response_id"],
        previous_response_id=previous(col("response_id")),
        previous_fields=previous(col("fields")),
    )
    changed_fields = concat(
        array_except("fields", "previous_fields"),
        array_except("previous_fields", "fields"),
    )
    drift_type = when(array_contains("fields", col("field_name")), "added").otherwise(
        "dropped"
    )
    return with_previous.withColumn("field_name", explode(changed_fields)).select(
        "response_id",
        "field_name",
        *endpoint_key,
        "previous_response_id",
        drift_type.alias("drift"),
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        DataFolder(spark, data_dir).responses, ["response_id"]
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every recorded response, quarantining the invalid ones."""
    return validate_responses(
        Namespace.scratch(spark), _read_responses(spark, data_dir)
    )


def payload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each endpoint's fields and types from all recorded responses."""
    return profile_fields(with_verdict(_read_responses(spark, data_dir)))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that each endpoint adds or drops between recorded responses."""
    return detect_schema_drift(_read_responses(spark, data_dir))
