"""Schema inference for JSON fields: find column types that fit every observed value."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    NumericType,
    StructField,
    StructType,
)

from lapwright.schemas import BIGINT, BOOLEAN, DOUBLE, STRING


def parse_shape(shape: str) -> DataType:
    """Parse a `schema_of_variant` string into a Spark data type."""
    return DataType.fromDDL(
        re.sub("(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", shape)
    )


def infer_common_type(data_types: Iterable[DataType]) -> DataType:
    """Recursively infer a common type for `data_types`.

    Struct fields are merged by name, and mixed integer and fractional types widen to double. Other conflicts fall
    back to string, as do values that are always null and objects that are always empty.
    """
    data_types = [data_type for data_type in data_types if data_type != NullType()]

    def all_instances_of(type_class: type) -> bool:
        return bool(data_types) and all(
            isinstance(data_type, type_class) for data_type in data_types
        )

    if all_instances_of(ArrayType):
        return ArrayType(
            infer_common_type(data_type.elementType for data_type in data_types)
        )
    if all_instances_of(StructType) and any(data_types):
        field_types = defaultdict(list)
        for field in (field for data_type in data_types for field in data_type):
            field_types[field.name].append(field.dataType)
        return StructType(
            [
                StructField(name, infer_common_type(field_types[name]))
                for name in sorted(field_types)
            ]
        )
    if all_instances_of(NumericType):
        return BIGINT if set(data_types) == {BIGINT} else DOUBLE
    return BOOLEAN if set(data_types) == {BOOLEAN} else STRING


def column_names(fields: Iterable[str], used_names: Iterable[str] = ()) -> list[str]:
    """Return a unique column name per field, appending underscores on collision. Spark names are case-insensitive."""
    names, used_names = [], {"", *used_names}
    for name in fields:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
