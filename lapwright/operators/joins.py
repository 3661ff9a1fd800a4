"""Joins whose skewed partitions can be split by adaptive query execution (AQE)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
)

from lapwright.functions.times import MICROS_PER_SECOND, time_bucket
from lapwright.operators.rows import all_not_null
from lapwright.session import materialize

_READINGS_PER_PART = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join `lookup_df` to `df` on same-named keys and an optional extra condition.

    No join hint is used: Spark broadcasts `lookup_df` if it is small enough and shuffles otherwise.
    AQE splits a skewed partition only if both sides come directly from a shuffle, and Spark skips the
    shuffle for a side that was just grouped or joined on the same keys. The join therefore includes a
    computed copy of the first key, which no existing partitioning can match. The original keys
    stay in the condition, so filters on them are still pushed down to the scans of both sides.

    If both sides are unique on the keys, there can be no skew and a plain join saves a shuffle.
    """
    key_copy_expr = f"greatest({keys[0]}, {keys[0]})"
    right_key_names = {key: f"_their_{key}" for key in [*keys, "_key_copy"]}
    left, right = (
        side.selectExpr("*", f"{key_copy_expr} AS _key_copy")
        for side in (df, lookup_df)
    )
    equality_op = "<=>" if nulls_match else "="
    keys_match = expr(
        " AND ".join(
            f"{left_key} {equality_op} {right_key}"
            for left_key, right_key in right_key_names.items()
        )
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop("_key_copy", *right_key_names.values())


def weighted_lookup_join(
    totals: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    sum_columns: Iterable[str],
) -> DataFrame:
    """Run a `lookup_join` that multiplies `sum_columns` by the duplicate count of each `lookup_df` row.

    Summing the result gives the same totals as a plain join, without the fan-out from duplicates.
    """
    joined = lookup_join(
        totals,
        lookup_df.groupBy(*lookup_df.columns).agg(count("*").alias("_copies")),
        keys,
        how,
    )
    weight = coalesce("_copies", lit(1))
    return joined.withColumns({name: col(name) * weight for name in sum_columns}).drop(
        "_copies"
    )


def asof_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    max_age_seconds: int,
) -> DataFrame:
    """Left join each event to its key's latest reading at or before it, at most `max_age_seconds` old.

    `readings` must have one row per key and time. Each reading becomes a validity interval, assigned
    to the time buckets that it overlaps. Dense buckets are split into sub-buckets, so an event is
    compared with only a few intervals. The intervals do not overlap, so events are never duplicated.
    """
    max_age_micros = max_age_seconds * MICROS_PER_SECOND
    valid_from = unix_micros(reading_time)
    valid_to = col("_until")
    event_micros = unix_micros(event_time)
    bucket_keys = [*keys, "_cell"]
    bucket_start = col("_cell") * max_age_micros

    def sub_bucket(micros: Column) -> Column:
        offset = least(greatest(micros - bucket_start, lit(0)), lit(max_age_micros - 1))
        return floor(offset * coalesce("_parts", lit(1)) / max_age_micros)

    valid_readings = readings.filter(all_not_null([*keys, reading_time]))
    reading_bucket = time_bucket(col(reading_time), max_age_seconds)
    split_counts = valid_readings.groupBy(*keys, reading_bucket.alias("_cell")).agg(
        ceil(count("*") / _READINGS_PER_PART).alias("_parts")
    )
    # Usually empty. Materializing gives it a known size, so it can be broadcast without shuffling the events.
    dense_buckets = materialize(split_counts.filter(col("_parts") > 1))

    next_valid_from = lead(valid_from).over(
        Window.partitionBy(*bucket_keys).orderBy(reading_time)
    )
    intervals = (
        valid_readings.withColumn(
            "_cell", explode(array(reading_bucket, reading_bucket + 1))
        )
        .withColumn("_until", least(next_valid_from - 1, valid_from + max_age_micros))
        .filter(valid_to >= bucket_start)
    )
    bucketed_intervals = lookup_join(intervals, dense_buckets, bucket_keys).withColumn(
        "_part", explode(sequence(sub_bucket(valid_from), sub_bucket(valid_to)))
    )
    bucketed_events = lookup_join(
        events.withColumn("_cell", time_bucket(col(event_time), max_age_seconds)),
        dense_buckets,
        bucket_keys,
    )
    joined = lookup_join(
        bucketed_events.withColumn("_part", sub_bucket(event_micros)),
        bucketed_intervals,
        [*bucket_keys, "_part"],
        condition=event_micros.between(valid_from, valid_to),
    )
    return joined.drop("_cell", "_parts", "_part", "_until")
