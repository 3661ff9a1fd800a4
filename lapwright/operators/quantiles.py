"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences of each non-null value per group, as the columns `value` and `copies`."""
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("value"))
        .agg(count("*").alias("copies"))
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, **fractions: float
) -> DataFrame:
    """Return each group's interpolated percentiles under the given names, and its non-null count as `counted`.

    Rows are pre-aggregated by group and value, which distributes a skewed group across the cluster. The
    final task then receives one count per distinct value. For measurements, that cardinality is bounded
    by the instrument's range and resolution rather than the row count: half an hour has 1.8 million
    milliseconds, regardless of how many cars are timed.
    """
    percentiles = [
        percentile("value", p, col("copies")).alias(name)
        for name, p in fractions.items()
    ]
    return (
        value_counts(df, keys, value)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("counted"), *percentiles)
    )
