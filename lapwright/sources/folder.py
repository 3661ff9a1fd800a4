"""Batch and streaming readers for a folder of Parquet timing tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import AtomicType, DataType, StructType

from lapwright.functions.times import iso_instant
from lapwright.schemas import FOLDER_TABLES, STRING, TIMESTAMP
from lapwright.sources.namespace import Namespace


@dataclass(frozen=True)
class DataFolder:
    """Tables stored as `<path>/<name>.parquet`, each a single file or a directory of files.

    `path` may also be a refreshed namespace. Raw tables then map to its bronze tables, API responses map to its
    landing table, and missing tables are read as empty.
    """

    spark: SparkSession
    path: str | Namespace

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. For a folder, this skips schema inference."""
        if isinstance(self.path, Namespace):
            return conform_to_schema(self.read_all_columns(name), FOLDER_TABLES[name])
        return self.spark.read.schema(FOLDER_TABLES[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def read_all_columns(self, name: str) -> DataFrame:
        """Read all stored columns of a table, including those not in its declared schema."""
        if isinstance(self.path, Namespace):
            table_name = (
                "api_landing"
                if name == "api_responses"
                else name.replace("raw_", "bronze_")
            )
            return self.path.table_or_empty(table_name, FOLDER_TABLES[name])
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        if isinstance(self.path, Namespace):
            raise ValueError(
                "Streams need a folder that files arrive in, but a refresh replaces its tables"
            )
        reader = self.spark.readStream.schema(FOLDER_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    @property
    def meetings(self) -> DataFrame:
        return self.read("raw_meetings")

    @property
    def sessions(self) -> DataFrame:
        return self.read("raw_sessions")

    @property
    def drivers(self) -> DataFrame:
        return self.read("raw_drivers")

    @property
    def laps(self) -> DataFrame:
        return self.read("raw_laps")

    @property
    def pit_stops(self) -> DataFrame:
        return self.read("raw_pit_stops")

    @property
    def weather(self) -> DataFrame:
        return self.read("raw_weather")

    @property
    def podiums(self) -> DataFrame:
        return self.read("podium_labels")

    @property
    def responses(self) -> DataFrame:
        return self.read("api_responses")


def repartition_small_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan by `keys` if it has too few partitions for the available cores; otherwise return it unchanged.

    The shuffle is worthwhile when a small file is expensive to process, as when parsing JSON or writing wide rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, so that ingested tables can feed the analyses.

    ISO 8601 strings are parsed as timestamps. Missing columns and values that cannot be cast become null.
    """

    def cast_column(name: str, target_type: DataType) -> Column:
        source_type = df.schema[name].dataType if name in df.columns else None
        if target_type == TIMESTAMP and source_type == STRING:
            return iso_instant(col(name))
        is_castable = source_type == target_type or (
            isinstance(source_type, AtomicType) and target_type != TIMESTAMP
        )
        return (
            col(name).try_cast(target_type)
            if is_castable
            else lit(None).cast(target_type)
        )

    return df.select(
        *(cast_column(field.name, field.dataType).alias(field.name) for field in schema)
    )
