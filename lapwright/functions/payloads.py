"""Validate and parse API responses with Spark's built-in JSON parser."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    ltrim,
    map_entries,
    rint,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from lapwright.functions.json_types import column_names
from lapwright.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, columns

# Validation statuses that a load accepts. Only "ok" responses contain records.
VALID_STATUSES = ["ok", "empty", "missing"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The JSON parser ignores anything after the first value. To detect trailing content, wrap the body in
# an array and append a sentinel, which is the second element only if the body was a single value.
_SENTINEL_FIELD = "_end_of_body"
_SENTINEL_JSON = f'[{{"{_SENTINEL_FIELD}":true}}]'


def _append_sentinel(body: Column) -> Column:
    return concat(lit("["), body, lit(f",{_SENTINEL_JSON}]"))


def record_count(body: Column) -> Column:
    """Count the records in a JSON array of objects. Return null for any other input."""

    def count_if_valid(parsed: Column) -> Column:
        records = get(parsed, 0)
        sentinel = get(get(parsed, 1), 0)
        return when(
            sentinel[_SENTINEL_FIELD] & forall(records, isnotnull), array_size(records)
        )

    parsed = from_json(
        _append_sentinel(body),
        f"array<array<struct<{_SENTINEL_FIELD}:boolean>>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the result to a lambda variable so the body is parsed once rather than once per reference.
    return transform(array(parsed), count_if_valid)[0].cast("bigint")


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one JSON value."""
    parsed = from_json(_append_sentinel(body), "array<string>", _STRICT_JSON_OPTIONS)
    return get(parsed, 1).eqNullSafe(_SENTINEL_JSON)


def verdict(status: Column, body: Column, num_records: Column) -> Column:
    """Classify a response by its HTTP status, its body and the body's `record_count`."""
    return (
        when(status.isNull(), "no_answer")
        .when(status == 404, "missing")
        .when(status >= 400, "http_error")
        .when(num_records > 0, "ok")
        .when(num_records == 0, "empty")
        .when(is_json(body), "not_records")
        .otherwise("not_json")
    )


def parse_text_records(body: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of each record into a struct of strings named `_0`, `_1`, ... Nested values stay JSON."""
    named_schema = StructType([StructField(name, STRING) for name in field_names])
    # Cast to rename the fields by position, since their names may differ only in case.
    positional_schema = columns(**{f"_{i}": STRING for i in range(len(field_names))})
    return from_json(body, ArrayType(named_schema), _STRICT_JSON_OPTIONS).cast(
        ArrayType(positional_schema)
    )


def parse_variant_records(spark: SparkSession, body: Column) -> Column:
    """Parse each record in the body into a map from field name to variant value.

    Duplicate keys keep their last value, matching load behavior. Spark only exposes this as a session config.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return from_json(body, "array<variant>", _STRICT_JSON_OPTIONS).cast(
        "array<map<string,variant>>"
    )


def infer_field_schemas(spark: SparkSession, body: Column) -> Column:
    """Return the distinct pairs of field `name` and inferred schema (`shape`) across the body's records."""

    def infer_record_schema(record: Column) -> Column:
        return map_entries(
            transform_values(record, lambda _, value: schema_of_variant(value))
        )

    field_schemas = array_distinct(
        flatten(transform(parse_variant_records(spark, body), infer_record_schema))
    )
    return field_schemas.cast("array<struct<name:string,shape:string>>")


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null on failure. Numbers may be quoted and must be finite.

    Arrays and structs are cast recursively. Elements that cannot be cast become null rather than being dropped.
    """
    if isinstance(data_type, ArrayType):
        items = from_json(
            when(ltrim(text).startswith("["), text),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        return transform(items, lambda item: try_cast_text(item, data_type.elementType))
    if isinstance(data_type, StructType):
        records = parse_text_records(concat(lit("["), text, lit("]")), data_type.names)
        return get(
            transform(
                records,
                lambda record: when(
                    record.isNotNull(), struct(*members(record, data_type))
                ),
            ),
            0,
        )
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast(DOUBLE))
    if data_type == DOUBLE:
        return when(F.abs(number) < inf, number)
    if data_type == BIGINT:
        return coalesce(
            text.try_cast(BIGINT), when(number == rint(number), number.try_cast(BIGINT))
        )
    if data_type == BOOLEAN:
        return when(text.isin("true", "false"), text == "true")
    return text


def members(
    record: Column, schema: StructType, reserved_names: Sequence[str] = ()
) -> list[Column]:
    """Cast the fields of a `parse_text_records` struct to typed columns, aliased to avoid `reserved_names`."""
    names = column_names(schema.names, reserved_names)
    return [
        try_cast_text(record[f"_{i}"], field.dataType).alias(names[i])
        for i, field in enumerate(schema)
    ]
