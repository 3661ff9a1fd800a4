"""Helpers for filtering, deduplicating, combining and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true where none of the named columns is null."""
    return reduce(and_, map(isnotnull, column_names))


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def asc_nulls_last(column_names: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(name) for name in column_names]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null is treated as a regular key value.

    Spark also applies the limit on the map side, so a key sends at most one row per input
    partition into the shuffle, however many duplicates it has.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run report, embedded in the plan so that no Python worker starts."""
    rows = list(rows)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)
