"""Tests that compare the sketch-based approximate jobs with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from lapwright.analysis.circuits import (
    approx_distinct_drivers,
    approx_lap_percentiles,
    estimate_distinct_drivers,
    estimate_percentiles,
)
from tests.builders import race, table
from tests.compare import run_reference_sql, sorted_tuples

FRACTIONS = (0.05, 0.5, 0.95, 0.99)


@pytest.mark.parametrize("folder", ["sample_dir", "unruly_dir"])
def test_approx_percentiles_are_observed_lap_times_within_rank_error(
    request, spark, folder
):
    folder = request.getfixturevalue(folder)
    exact = {
        (row["circuit"], row["year"]): row["times"]
        for row in run_reference_sql("sorted_lap_times", folder).to_pylist()
    }
    rows = approx_lap_percentiles(spark, folder).collect()
    assert {(circuit, year): lap_count for circuit, year, lap_count, *_ in rows} == {
        key: len(v) for key, v in exact.items()
    }
    for circuit, year, lap_count, *estimates in rows:
        for quantile, estimate in zip(FRACTIONS, estimates):
            min_rank = bisect_left(exact[circuit, year], estimate) + 1
            max_rank = bisect_right(exact[circuit, year], estimate)
            assert min_rank <= max_rank
            assert (
                max(min_rank - quantile * lap_count, quantile * lap_count - max_rank)
                <= 0.001 * lap_count + 1
            )


@pytest.mark.parametrize("folder", ["sample_dir", "unruly_dir"])
def test_approx_distinct_drivers_is_exact_at_low_cardinality(request, spark, folder):
    folder = request.getfixturevalue(folder)
    exact = {
        tuple(row.values())
        for row in run_reference_sql("distinct_drivers", folder).to_pylist()
    }
    assert set(sorted_tuples(approx_distinct_drivers(spark, folder))) == exact


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    row_count = 200_000
    sessions = table(spark, "raw_sessions", [race(1)])
    base_df = spark.range(row_count, numPartitions=7).withColumn("session_key", lit(1))
    permuted_times = base_df.withColumn(
        "lap_duration", col("id") * 7919 % row_count + 1.0
    )
    laps = table(spark, "raw_laps", []).unionByName(
        permuted_times, allowMissingColumns=True
    )
    _, _, _, *estimates = estimate_percentiles(laps, sessions).first()
    assert estimates == pytest.approx(
        [row_count * quantile for quantile in FRACTIONS], abs=200
    )

    drivers = base_df.withColumn("full_name", col("id").cast("string"))
    unique_result, duplicated_result = (
        estimate_distinct_drivers(df, sessions)
        for df in (drivers, drivers.union(drivers).repartition(3))
    )
    (estimate,) = {
        row.drivers_estimate for row in unique_result.union(duplicated_result).collect()
    }
    assert estimate == pytest.approx(row_count, rel=0.03)
