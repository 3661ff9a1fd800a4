"""Mergeable partial aggregates of laps, for computing means and standard deviations at any coarser grain.

Laps are by far the largest table. Pre-aggregating them to one row per car greatly reduces the input to
downstream joins and shuffles, and allows incremental updates without rereading existing laps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapwright.functions.numbers import (
    exact_square_sum,
    exact_sum,
    mean_from_sum,
    stddev_from_sums,
)
from lapwright.schemas import BIGINT, DOUBLE, columns
from lapwright.timing import SECTORS, plausible_lap_number

# Times are summed in milliseconds.
TOTALS_SCHEMA = columns(
    laps=BIGINT,
    numbered_laps=BIGINT,
    pit_laps=BIGINT,
    time_sum=DOUBLE,
    time_squares=DOUBLE,
    **{f"{sector}_sum": DOUBLE for sector in SECTORS},
    **{f"{sector}_count": BIGINT for sector in SECTORS},
    best_time=DOUBLE,
)
SUM_COLUMNS = [name for name in TOTALS_SCHEMA.names if name != "best_time"]


def lap_totals(
    timed_laps: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate laps by `keys` into the `TOTALS_SCHEMA` columns, plus any `extra_aggs`."""
    lap_time = col("lap_time_seconds")
    return timed_laps.groupBy(*keys).agg(
        count("*").alias("laps"),
        count(plausible_lap_number()).alias("numbered_laps"),
        F.sum(col("is_pit_out_lap").try_cast("boolean").cast("int")).alias("pit_laps"),
        exact_sum(lap_time).alias("time_sum"),
        exact_square_sum(lap_time).alias("time_squares"),
        *(exact_sum(col(sector)).alias(f"{sector}_sum") for sector in SECTORS),
        *(count(sector).alias(f"{sector}_count") for sector in SECTORS),
        F.min(lap_time).alias("best_time"),
        *extra_aggs,
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial totals by `keys` and compute any `extra_aggs`."""
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    return totals.groupBy(*keys).agg(
        *sums, F.min("best_time").alias("best_time"), *extra_aggs
    )


def mean_time() -> Column:
    """Compute the mean lap time from a totals row."""
    return mean_from_sum(col("time_sum"), col("laps"))


def time_stddev() -> Column:
    """Compute the sample standard deviation of lap times from a totals row."""
    return stddev_from_sums(col("time_sum"), col("time_squares"), col("laps"))


def mean_sector(sector: str) -> Column:
    """Compute a sector's mean time from a totals row."""
    return mean_from_sum(col(f"{sector}_sum"), col(f"{sector}_count"))
