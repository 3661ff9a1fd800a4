"""Ranks, lag/lead values and running totals over groups too large for one task.

A window function sorts a whole group in one task. `with_running_columns` instead range-partitions
the rows into evenly sized slices, runs the window within each slice, and corrects the few groups
that span a boundary using one summary row per slice. `with_running_columns_by_bucket` does the same
with slices derived from the row values, which needs no sampling or materialization.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lapwright.operators.joins import lookup_join
from lapwright.session import materialize, materialize_with_metrics

_SLICE, _ORDINAL = "_slice", "_ordinal"
_BLOCK_BITS = 10


@dataclass(frozen=True)
class RunningColumn:
    """Specification of a column that depends on the other rows of an ordered group.

    `over` evaluates it over a window of either rows or slice summaries. `summary` aggregates
    a slice, and `combine` merges the result within the slice with that of the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _over_preceding_rows(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: agg_func(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(inside: Column, outside: Column) -> Column:
    return coalesce(inside, lit(0)) + coalesce(outside, lit(0))


def _wrap_in_struct(value: Column) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(value.alias("value"))


def _coalesce_and_unwrap(inside: Column, outside: Column) -> Column:
    return coalesce(inside, outside)["value"]


def sum_before(value: Column) -> RunningColumn:
    """Return the sum over the group's preceding rows, or 0 if there are none."""
    return RunningColumn(value, _over_preceding_rows(F.sum), F.sum, _null_safe_add)


def min_before(value: Column) -> RunningColumn:
    """Return the minimum over the group's preceding rows."""
    return RunningColumn(value, _over_preceding_rows(F.min), F.min, least)


def max_before(value: Column) -> RunningColumn:
    """Return the maximum over the group's preceding rows."""
    return RunningColumn(value, _over_preceding_rows(F.max), F.max, greatest)


def position() -> RunningColumn:
    """Return the 1-based row number within the group, as a bigint."""
    return RunningColumn(
        lit(1),
        _over_preceding_rows(F.sum),
        F.sum,
        lambda inside, outside: _null_safe_add(inside, outside) + 1,
    )


def previous(value: Column) -> RunningColumn:
    """Return the value from the previous row (lag)."""
    return RunningColumn(
        _wrap_in_struct(value),
        lambda v, w: lag(v).over(w),
        lambda v: max_by(v, _ORDINAL),
        _coalesce_and_unwrap,
    )


def following(value: Column) -> RunningColumn:
    """Return the value from the next row (lead)."""
    return RunningColumn(
        _wrap_in_struct(value),
        lambda v, w: lead(v).over(w),
        lambda v: min_by(v, _ORDINAL),
        _coalesce_and_unwrap,
    )


def leading(value: Column) -> RunningColumn:
    """Return the value from the group's first row."""
    return RunningColumn(
        _wrap_in_struct(value),
        lambda v, w: first(v).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        lambda v: min_by(v, _ORDINAL),
        lambda inside, outside: _coalesce_and_unwrap(outside, inside),
    )


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **columns: RunningColumn,
) -> DataFrame:
    """Add running columns, grouped by `keys` and ordered by `order_by`.

    Rows that tie on keys and sort order share a slice, so collapse duplicates first. The slices are
    materialized because their boundaries are sampled and must be the same for every consumer.
    """
    sliced_df, metrics = materialize_with_metrics(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), _ORDINAL: monotonically_increasing_id()}
        ),
        was_cut=F.max(_SLICE) > F.min(_SLICE),
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(_ORDINAL)
    windowed_df = sliced_df.withColumns(
        {name: spec.over(spec.value, slice_window) for name, spec in columns.items()}
    )
    # A single slice needs no correction, and a literal false filter lets Spark eliminate the join.
    multi_slice_df = sliced_df.filter(lit(bool(metrics["was_cut"])))
    # Safe to broadcast: at most two rows per slice, since only its first and last groups can span slices.
    corrections_df = broadcast(_aggregate_other_slices(multi_slice_df, keys, columns))
    return lookup_join(
        windowed_df, corrections_df, [*keys, _SLICE], nulls_match=True
    ).select(*rows.columns, *_combine_slice_results(columns))


def with_running_columns_by_bucket(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order_by: Sequence[Column | str],
    **columns: RunningColumn,
) -> DataFrame:
    """Add running columns like `with_running_columns`, sliced by `bucket_expr` (e.g. a lap block).

    `order_by` must be ascending, and `bucket_expr` must be non-decreasing in that order.
    The rows are shuffled once. Those with a null key or bucket are computed from their own slice only.
    """
    sliced_df = rows.withColumns({_SLICE: bucket_expr, _ORDINAL: struct(*order_by)})
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    windowed_df = sliced_df.withColumns(
        {name: spec.over(spec.value, slice_window) for name, spec in columns.items()}
    )
    joined_df = windowed_df.join(
        _aggregate_other_slices(sliced_df, keys, columns), [*keys, _SLICE], "left"
    )
    return joined_df.select(*rows.columns, *_combine_slice_results(columns))


def _combine_slice_results(columns: dict[str, RunningColumn]) -> list[Column]:
    return [
        spec.combine(col(name), col(f"_other_{name}")).alias(name)
        for name, spec in columns.items()
    ]


def _aggregate_other_slices(
    sliced_df: DataFrame, keys: Sequence[str], columns: dict[str, RunningColumn]
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate the contribution of the group's other slices."""
    summaries = sliced_df.groupBy(*keys, _SLICE).agg(
        *(spec.summary(spec.value).alias(name) for name, spec in columns.items())
    )
    group_window = Window.partitionBy(*keys)
    other_slice_cols = [
        spec.over(col(name), group_window.orderBy(_SLICE)).alias(f"_other_{name}")
        for name, spec in columns.items()
    ]
    return (
        summaries.select(
            *keys,
            _SLICE,
            count("*").over(group_window).alias("_slices"),
            *other_slice_cols,
        )
        .filter(col("_slices") > 1)
        .drop("_slices")
    )


def with_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    index_col: str,
    lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that only need rows whose integer `index_col` is at most `lookback` lower.

    The index must be unique within a key. Each block of index values is its own window partition, padded
    with copies of the previous block's last few rows, so this needs one shuffle and no slice summaries.
    """
    block_id_sql = f"shiftright({index_col}, {_BLOCK_BITS})"
    block_ids = expr(
        f"explode(sequence({block_id_sql}, shiftright({index_col} + {lookback}, {_BLOCK_BITS})))"
    )
    window = Window.partitionBy(*keys, "_block").orderBy(index_col)
    return (
        rows.withColumn("_block", block_ids)
        .withColumns(columns(window))
        .filter(f"_block = {block_id_sql}")
        .drop("_block")
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add a rank: one plus the number of rows in the group with a lower score, so ties share a rank.

    Only the distinct scores are sorted, which suits low-cardinality values such as counts and rounded measurements.
    """
    scored_df = materialize(rows.withColumn("_score", score))
    lower_score_count = _over_preceding_rows(F.sum)(
        col("count"), Window.partitionBy(*keys).orderBy("_score")
    )
    ranks = (
        scored_df.groupBy(*keys, "_score")
        .count()
        .select(
            *keys, "_score", _null_safe_add(lower_score_count, lit(1)).alias(output_col)
        )
    )
    return lookup_join(scored_df, ranks, [*keys, "_score"], nulls_match=True).drop(
        "_score"
    )
