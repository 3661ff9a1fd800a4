"""Mergeable lap, pit stop and weather aggregates for every combination of driver, team and circuit, by season."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from lapwright.functions.numbers import exact_square_sum, exact_sum
from lapwright.functions.text import normalize_text
from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import first_per_key, alias_columns, union_all
from lapwright.plans.gold import aggregate_silver_laps
from lapwright.plans.inputs import RawInputs
from lapwright.plans.silver import select_session_attributes
from lapwright.schemas import CAR_KEY, DRIVER_TEAM_KEY, SESSION_KEY
from lapwright.session import materialize
from lapwright.sources.namespace import Namespace
from lapwright.timing import SECTORS, with_roster

# Maps each dimension that a question can reference to its source column.
DIMENSION_COLUMNS = {"driver": "driver_name", "team": "team_name", "circuit": "circuit"}

_WEATHER_COLUMNS = {
    "air": "avg_air_temp",
    "track": "avg_track_temp",
    "humidity": "avg_humidity",
    "wind": "avg_wind_speed",
}


class Facts(NamedTuple):
    """Tables used to answer questions. Names are keyed by `normalize_text`, so spelling variants share a key.

    `totals` is keyed by `driver`, `team` and `circuit` (null means "all"), `year` and `measure`. Each row holds the
    number of `events` and, over their non-null values, the `count`, the `sum` and sum of `squares` in thousandths,
    and the minimum (`least`). `names` maps each dimension (`subject`) and `key` to its most common `spelling`.
    """

    totals: DataFrame
    names: DataFrame


def build_facts(namespace: Namespace, raw: RawInputs | None = None) -> Facts:
    """Build the fact tables from silver race laps, gold race weather and the pit stops counted in gold.

    Pit stops and rosters are read from the namespace's bronze tables unless `raw` is provided.
    """
    raw = raw or RawInputs.from_bronze(namespace)
    car_totals = materialize(
        _add_dimension_keys(aggregate_silver_laps(namespace.table("silver_laps")))
    )
    stops_with_roster = with_roster(
        raw.pit_stops.select(*CAR_KEY, "pit_duration"), raw.drivers, *DRIVER_TEAM_KEY
    )
    stops = materialize(
        _add_dimension_keys(
            lookup_join(
                stops_with_roster,
                select_session_attributes(namespace.table("silver_sessions")),
                SESSION_KEY,
            )
        )
    )
    races = namespace.table("gold_circuit_stats").withColumn(
        "circuit", normalize_text(col("circuit"))
    )

    duration = col("pit_duration")
    sector_measures = {
        f"sector_{number}": _build_totals_struct(
            count=F.sum(f"{sector}_count"), sum=F.sum(f"{sector}_sum")
        )
        for number, sector in enumerate(SECTORS, 1)
    }
    lap_measure = _build_totals_struct(
        events=F.sum("numbered_laps"),
        count=F.sum("laps"),
        sum=F.sum("time_sum"),
        squares=F.sum("time_squares"),
        least=F.min("best_time"),
    )
    stop_measure = _build_totals_struct(
        events=count("*"),
        count=count(duration),
        sum=exact_sum(duration),
        squares=exact_square_sum(duration),
        least=F.min(duration),
    )
    weather_measures = {
        name: _build_totals_struct(count=count(column), sum=exact_sum(col(column)))
        for name, column in _WEATHER_COLUMNS.items()
    }
    count_measures = {
        "race": _build_totals_struct(events=count_distinct(*SESSION_KEY)),
        "out_lap": _build_totals_struct(events=F.sum("pit_laps")),
    }
    cubes = [
        _build_measure_cube(
            car_totals,
            list(DIMENSION_COLUMNS),
            lap=lap_measure,
            **count_measures,
            **sector_measures,
        ),
        _build_measure_cube(stops, list(DIMENSION_COLUMNS), stop=stop_measure),
        _build_measure_cube(
            races,
            ["circuit"],
            wet_race=_build_totals_struct(events=F.sum("had_rain")),
            **weather_measures,
        ),
    ]
    return Facts(
        union_all(cubes),
        _get_most_common_spellings(
            car_totals.select("names").union(stops.select("names"))
        ),
    )


def _add_dimension_keys(rows: DataFrame) -> DataFrame:
    """Add a normalized key column for each dimension, and keep the original spellings in `names`."""
    renamed = rows.withColumnsRenamed(
        {column: f"{dim}_spelling" for dim, column in DIMENSION_COLUMNS.items()}
    )
    with_keys = renamed.withColumns(
        {dim: normalize_text(col(f"{dim}_spelling")) for dim in DIMENSION_COLUMNS}
    )
    name_exprs = [
        f"named_struct('subject', '{dim}', 'key', {dim}, 'spelling', {dim}_spelling)"
        for dim in DIMENSION_COLUMNS
    ]
    return with_keys.withColumn("names", array(*map(expr, name_exprs)))


def _build_totals_struct(**aggregates: Column) -> Column:
    fields = ("events", "count", "sum", "squares", "least")
    return struct(
        *(aggregates.get(name, lit(None)).cast("double").alias(name) for name in fields)
    )


def _build_measure_cube(
    rows: DataFrame, dimensions: list[str], **measures: Column
) -> DataFrame:
    grouping_sets = [
        ["year", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cube = rows.groupingSets(grouping_sets, "year", *dimensions).agg(
        *alias_columns(measures)
    )
    unpivoted = cube.unpivot(["year", *dimensions], list(measures), "measure", "totals")
    return unpivoted.select(*dimensions, "year", "measure", "totals.*")


def _get_most_common_spellings(names: DataFrame) -> DataFrame:
    counts = (
        names.select(inline("names"))
        .filter("key != ''")
        .groupBy("subject", "key", "spelling")
        .count()
    )
    return first_per_key(
        counts, ["subject", "key"], [desc("count"), col("spelling")]
    ).drop("count")
