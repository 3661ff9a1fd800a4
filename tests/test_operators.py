"""Tests that compare the skew-safe operators with their naive single-task equivalents."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    first,
    lag,
    lead,
    lit,
    rank,
    row_number,
    shiftright,
)

from lapwright.operators import running
from lapwright.operators.components import connected_components
from lapwright.operators.joins import asof_join, lookup_join, weighted_lookup_join
from lapwright.operators.minimise import NotConverged, minimise
from lapwright.operators.pairs import generate_pairs
from lapwright.operators.quantiles import exact_percentiles
from lapwright.operators.rows import create_literal_df
from lapwright.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from tests.builders import at
from tests.compare import sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """A DataFrame with half its rows on one hot key, a quarter on a null key, and some null values."""
    rng = Random(5)
    rows = [
        (
            rng.choice([1, 1, None, rng.randint(2, 40)]),
            number,
            rng.choice([None, rng.randint(-50, 50)]),
        )
        for number in range(2000)
    ]
    return create_literal_df(
        spark, rows, columns(key=BIGINT, number=BIGINT, value=BIGINT)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_match_window_functions(skewed, keys):
    value = col("value")
    order_by = [desc("number")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "position": (running.position(), row_number().over(window)),
        "sum_before": (
            running.sum_before(value),
            coalesce(F.sum(value).over(preceding_window), lit(0)),
        ),
        "min_before": (running.min_before(value), F.min(value).over(preceding_window)),
        "max_before": (running.max_before(value), F.max(value).over(preceding_window)),
        "previous": (running.previous(value), lag(value).over(window)),
        "following": (running.following(value), lead(value).over(window)),
        "leading": (running.leading(value), first(value).over(window)),
    }
    actual = running.with_running_columns(
        skewed, keys, order_by, **{name: case[0] for name, case in cases.items()}
    )
    assert sorted_tuples(actual) == sorted_tuples(
        skewed.withColumns({name: case[1] for name, case in cases.items()})
    )


def test_bucketed_running_columns_match_range_partitioned_version(skewed):
    df = skewed.dropna(subset="key")
    value = col("value")
    builders = (
        running.sum_before,
        running.max_before,
        running.previous,
        running.following,
        running.leading,
    )
    specs = {
        "position": running.position(),
        **{builder.__name__: builder(value) for builder in builders},
    }
    bucketed = running.with_running_columns_by_bucket(
        df, ["key"], shiftright("number", 6), ["number"], **specs
    )
    assert sorted_tuples(bucketed) == sorted_tuples(
        running.with_running_columns(df, ["key"], ["number"], **specs)
    )


def test_lookback_columns_match_plain_window_across_blocks(skewed):
    def rolling_sum(window):
        return {"recent": F.sum("value").over(window.rangeBetween(-9, 0))}

    df = skewed.withColumn("number", col("number") - 700)
    expected = df.withColumns(rolling_sum(Window.partitionBy("key").orderBy("number")))
    assert sorted_tuples(
        running.with_lookback_columns(df, ["key"], "number", 9, rolling_sum)
    ) == sorted_tuples(expected)


def test_with_rank_matches_window_rank(skewed):
    actual = running.with_rank(skewed, ["key"], col("value"), "rank")
    expected = skewed.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_exact_percentiles_match_numpy_interpolation(skewed):
    groups = {}
    for key, value in sorted_tuples(skewed.dropna(subset="value"), "key", "value"):
        groups.setdefault(key, []).append(value)
    result = exact_percentiles(
        skewed, ["key"], col("value"), low=0.0, middle=0.5, high=0.9, top=1.0
    )
    assert {key: list(stats) for key, *stats in result.collect()} == {
        key: pytest.approx([len(values), *np.percentile(values, [0, 50, 90, 100])])
        for key, values in groups.items()
    }


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_literal_df(spark, [[1], [2], [None]], columns(key=BIGINT))
    names = create_literal_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], columns(key=BIGINT, name=STRING)
    )
    assert sorted_tuples(lookup_join(df, names, ["key"])) == [
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, None),
    ]
    assert sorted_tuples(
        lookup_join(df, names, ["key"], "inner", nulls_match=True)
    ) == [(1, "a"), (1, "b"), (None, "c")]
    assert sorted_tuples(lookup_join(df, names, ["key"], "left_anti")) == [
        (2,),
        (None,),
    ]


def test_asof_join_tolerance_bounds_are_inclusive(spark):
    seconds = [9.999999, 10, 299, 300, 310, 310.000001, 599.999999, 600, 900, 901]
    events = create_literal_df(
        spark,
        [(1, at(second)) for second in seconds],
        columns(key=BIGINT, time=TIMESTAMP),
    )
    readings = create_literal_df(
        spark,
        [
            (1, at(10), "first"),
            (1, at(600), "second"),
            (2, at(0), "other key"),
            (1, None, "undated"),
        ],
        columns(key=BIGINT, taken=TIMESTAMP, name=STRING),
    )
    actual = [
        name
        for _, name in sorted_tuples(
            asof_join(events, readings, ["key"], "time", "taken", 300), "time", "name"
        )
    ]
    assert actual == [
        None,
        "first",
        "first",
        "first",
        "first",
        None,
        None,
        "second",
        "second",
        None,
    ]


def test_asof_join_is_exact_for_dense_readings(spark):
    rng = Random(9)
    reading_ms = sorted({rng.randrange(250_000, 700_000) for _ in range(3_000)})
    event_ms = [
        *rng.sample(reading_ms, 200),
        *(rng.randrange(200_000, 1_100_000) for _ in range(2_000)),
    ]
    readings = create_literal_df(
        spark,
        [(1, at(ms / 1000), ms) for ms in reading_ms],
        columns(key=BIGINT, taken=TIMESTAMP, taken_ms=BIGINT),
    )
    events = create_literal_df(
        spark,
        [(1, at(ms / 1000), ms) for ms in event_ms],
        columns(key=BIGINT, at=TIMESTAMP, ms=BIGINT),
    )
    assert sorted_tuples(
        asof_join(events, readings, ["key"], "at", "taken", 300), "ms", "taken_ms"
    ) == [
        (
            ms,
            max(
                (reading for reading in reading_ms if 0 <= ms - reading <= 300_000),
                default=None,
            ),
        )
        for ms in sorted(event_ms)
    ]


def test_weighted_lookup_join_totals_match_plain_join(skewed):
    totals = skewed.groupBy("key").agg(F.sum("value").alias("total"))
    labels = skewed.filter("key < 30").select("key", (col("number") % 2).alias("label"))
    actual = weighted_lookup_join(totals, labels, ["key"], "left", ["total"])
    expected = totals.join(labels, "key", "left")
    assert sorted_tuples(actual.groupBy("label").sum("total")) == sorted_tuples(
        expected.groupBy("label").sum("total")
    )
    assert actual.count() <= 2 * totals.count()


def test_tiling_large_group_generates_each_pair_exactly_once(spark):
    rows = [(1, number) for number in range(40)] + [(2, 1), (2, 2), (3, 1)]
    pairs = generate_pairs(
        create_literal_df(spark, rows, columns(key=BIGINT, number=BIGINT)),
        ["key"],
        "number",
        tile_size=6,
    )
    expected = [(1, *pair) for pair in combinations(range(40), 2)] + [(2, 1, 2)]
    assert sorted_tuples(pairs, "key", "a.number", "b.number") == expected


def test_connected_components_labels_path_star_and_cycle_graphs(spark):
    path = Random(7).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        (7_000, 7_001),
        (7_001, 7_002),
    ]
    edges += [(7_002, 7_000), (7_001, 7_000), (9_000, 9_000)]
    labels = connected_components(
        create_literal_df(spark, edges, columns(a=BIGINT, b=BIGINT))
    )
    components = [range(200), range(400, 500), range(7_000, 7_003)]
    assert sorted_tuples(labels) == [
        (node, component[0]) for component in components for node in component
    ]


@pytest.fixture
def springs(spark):
    """A quadratic problem on a cycle graph, coupling each node to its target and more strongly to its two neighbours."""
    targets = np.random.default_rng(1).normal(size=30)
    targets_df = create_literal_df(
        spark, enumerate(targets.tolist()), columns(id=BIGINT, target=DOUBLE)
    )

    def compute_derivatives(params_df):
        neighbour_ids = explode(
            array((col("id") + 1) % 30, (col("id") + 29) % 30)
        ).alias("id")
        neighbour_sums = (
            params_df.select(neighbour_ids, "x")
            .groupBy("id")
            .agg(F.sum("x").alias("near"))
        )
        gradient = 7 * col("x") - 3 * col("near") - col("target")
        joined = params_df.join(neighbour_sums, "id").join(targets_df, "id")
        return joined.select(
            "id", gradient.alias("gradient"), lit(7.0).alias("curvature")
        )

    hessian = (
        7 * np.eye(30) - 3 * np.roll(np.eye(30), 1, 0) - 3 * np.roll(np.eye(30), -1, 0)
    )
    return targets_df, compute_derivatives, np.linalg.solve(hessian, targets)


def test_minimise_converges_to_optimum(springs):
    ids, derivatives_fn, optimum = springs
    assert [
        x for _, x in sorted_tuples(minimise(ids, derivatives_fn, tolerance=1e-3))
    ] == pytest.approx(optimum, abs=1e-3)


def test_minimise_raises_when_not_converged(springs):
    ids, derivatives_fn, _ = springs
    with pytest.raises(NotConverged):
        minimise(ids, derivatives_fn, tolerance=1e-3, max_passes=2)
