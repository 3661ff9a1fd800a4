"""The six raw input tables for silver and gold, read from bronze or from a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapwright.plans.bronze import BRONZE_TABLES
from lapwright.sources.folder import DataFolder
from lapwright.sources.namespace import Namespace


@dataclass(frozen=True)
class RawInputs:
    """One DataFrame per feed, each with at least its declared bronze columns."""

    meetings: DataFrame
    sessions: DataFrame
    drivers: DataFrame
    laps: DataFrame
    pit_stops: DataFrame
    weather: DataFrame

    @classmethod
    def from_bronze(cls, namespace: Namespace) -> RawInputs:
        """Read a namespace's bronze tables. A table that was never written is treated as empty."""
        tables = {
            table_name.removeprefix("bronze_"): namespace.table_or_empty(
                table_name, schema
            )
            for table_name, schema in BRONZE_TABLES.values()
        }
        return cls(**tables)

    @classmethod
    def from_folder(cls, folder: DataFolder) -> RawInputs:
        """Read the raw tables from a data folder. Sessions and laps keep their undeclared columns."""
        sessions = folder.read_all_columns("raw_sessions")
        laps = folder.read_all_columns("raw_laps")
        return cls(
            folder.meetings,
            sessions,
            folder.drivers,
            laps,
            folder.pit_stops,
            folder.weather,
        )
