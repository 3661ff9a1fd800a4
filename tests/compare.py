"""Helpers for comparing Spark results with DuckDB results and handwritten expected rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapwright.definitions import build_duckdb_sql
from lapwright.schemas import FOLDER_TABLES


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the named relation's reference SQL in DuckDB against a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in FOLDER_TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(build_duckdb_sql(name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field) for field in actual.schema] == [
        _normalize_type(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.fill_null(0),
                expected_col.fill_null(0),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            raise AssertionError(
                f"{name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = (df.select(*cols) if cols else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _normalize_type(field: pa.Field) -> str:
    if pa.types.is_list(field.type):
        return f"list of {_normalize_type(field.type.value_field)}"
    return (
        "timestamp"
        if pa.types.is_timestamp(field.type)
        else str(field.type).removeprefix("large_")
    )


def _sortable(values: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    return (
        pa.array(map(str, values.to_pylist()), pa.string())
        if pa.types.is_list(values.type)
        else values
    )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = {
        field.name: _sortable(table[field.name])
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_keys = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
