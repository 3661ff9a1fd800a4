"""Raw table audits: coverage, referential integrity, duplicate keys and value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_samp,
    when,
)

from lapwright.operators.rows import all_not_null, create_literal_df, union_all
from lapwright.schemas import CAR_KEY, LAP_KEY, SESSION_KEY, STRING, columns
from lapwright.sources.folder import DataFolder
from lapwright.timing import races

# Foreign key relationships as (child table, parent table, key columns).
FOREIGN_KEYS = (
    ("raw_sessions", "raw_meetings", ["meeting_key"]),
    ("raw_drivers", "raw_sessions", SESSION_KEY),
    ("raw_laps", "raw_sessions", SESSION_KEY),
    ("raw_pit_stops", "raw_sessions", SESSION_KEY),
    ("raw_weather", "raw_sessions", SESSION_KEY),
    ("raw_laps", "raw_drivers", CAR_KEY),
    ("raw_pit_stops", "raw_drivers", CAR_KEY),
)
# Columns expected to uniquely identify a row in each table.
PRIMARY_KEYS = {
    "raw_meetings": ["meeting_key"],
    "raw_sessions": SESSION_KEY,
    "raw_drivers": CAR_KEY,
    "raw_laps": LAP_KEY,
    "raw_pit_stops": LAP_KEY,
    "raw_weather": [*SESSION_KEY, "measured_at"],
}
# Numeric measure columns in each table.
MEASURES = {
    "raw_laps": [
        "duration_sector_1",
        "duration_sector_2",
        "duration_sector_3",
        "lap_duration",
        "trap_speed",
    ],
    "raw_pit_stops": ["pit_duration"],
    "raw_weather": [
        "air_temperature",
        "track_temperature",
        "humidity",
        "wind_speed",
        "rainfall",
    ],
}


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def feed_coverage(sessions: DataFrame, **feeds: DataFrame) -> DataFrame:
    """Count the rows per race in each named feed, and flag races that have data in every feed."""
    combined = union_all(
        feed.select(*SESSION_KEY, lit(1).alias(name)) for name, feed in feeds.items()
    )
    row_counts = combined.groupBy(*SESSION_KEY).agg(
        *(count(name).alias(name) for name in feeds)
    )
    coverage = (
        races(sessions)
        .select(*SESSION_KEY, "year")
        .join(row_counts, SESSION_KEY, "left")
        .fillna(0, list(feeds))
    )
    return coverage.withColumn("is_complete", array_min(array(*feeds)) > 0)


def count_orphans(child: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single-row summary of child rows whose foreign key is null or missing from the parent."""
    combined = union_all(
        [
            child.select(*key, lit(1).alias("child")),
            parent.select(*key, lit(1).alias("parent")),
        ]
    )
    key_counts = combined.groupBy(*key).agg(
        count("child").alias("children"), count("parent").alias("parents")
    )
    child_count = col("children")
    is_orphan = all_not_null(key) & (col("parents") == 0)
    return key_counts.agg(
        _sum_or_zero(child_count).alias("child_rows"),
        _sum_or_zero(when(~all_not_null(key), child_count)).alias("null_key_rows"),
        _sum_or_zero(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate keys and keys with conflicting rows. Keys containing nulls are ignored."""
    distinct_rows = (
        df.filter(all_not_null(key))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    key_counts = distinct_rows.groupBy(*key).agg(
        F.sum("copies").alias("rows"), count("*").alias("versions")
    )
    return key_counts.agg(
        count("*").alias("distinct_keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        _sum_or_zero(col("rows") - 1).alias("surplus_rows"),
        count_if(col("versions") > 1).alias("conflicting_keys"),
    )


def profile_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, range, mean and standard deviation for every column of the given tables in one pass."""
    measure_key = ["table_name", "column_name"]
    unpivoted = union_all(
        df.select(*(col(name).cast("double") for name in df.columns)).unpivot(
            [lit(table).alias("table_name"), lit(True).alias("is_cell")],
            df.columns,
            "column_name",
            "value",
        )
        for table, df in tables.items()
    )
    # Add a placeholder row per measure so that columns of empty tables still appear in the report.
    measure_names = [
        (table, name) for table, df in tables.items() for name in df.columns
    ]
    placeholders = create_literal_df(
        unpivoted.sparkSession,
        measure_names,
        columns(table_name=STRING, column_name=STRING),
    )
    value = col("value")
    return (
        union_all([unpivoted, placeholders])
        .groupBy(*measure_key)
        .agg(
            count(value).alias("filled"),
            (count("is_cell") - count(value)).alias("null_rows"),
            count_if(value <= 0).alias("not_positive"),
            count_distinct(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )
    )


def race_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which races are missing roster, lap, pit stop or weather data and should be refetched."""
    folder = DataFolder(spark, data_dir)
    return feed_coverage(
        folder.sessions,
        roster_rows=folder.drivers,
        lap_rows=folder.laps,
        pit_rows=folder.pit_stops,
        weather_rows=folder.weather,
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key relationship between raw tables."""
    folder = DataFolder(spark, data_dir)
    return union_all(
        count_orphans(folder.read(child), folder.read(parent), key).select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )
        for child, parent, key in FOREIGN_KEYS
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting keys in each raw table. Rows differing only in `received_at` do not conflict."""
    folder = DataFolder(spark, data_dir)
    return union_all(
        count_duplicates(folder.read(table).drop("received_at"), key).select(
            lit(table).alias("table_name"), "*"
        )
        for table, key in PRIMARY_KEYS.items()
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric measure in the lap, pit stop and weather tables."""
    folder = DataFolder(spark, data_dir)
    return profile_measures(
        {
            table: folder.read(table).select(*column_names)
            for table, column_names in MEASURES.items()
        }
    )
