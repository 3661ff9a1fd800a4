"""Builders for small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapwright.schemas import FOLDER_TABLES

SERVICE = "https://timing.example/v1"


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after noon UTC on a fixed race day."""
    return datetime(2024, 8, 14, 12, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def lap(session, car, number, seconds, **overrides) -> dict:
    keys = {"session_key": session, "driver_number": car, "lap_number": number}
    return {**keys, "lap_duration": seconds, "received_at": at(0), **overrides}


def race(session, **overrides) -> dict:
    return {
        "session_key": session,
        "session_type": "Race",
        "year": 2024,
        "circuit_short_name": "Alpha",
        **overrides,
    }


def entry(session, car, name, team, **overrides) -> dict:
    return {
        "session_key": session,
        "driver_number": car,
        "full_name": name,
        "team_name": team,
        **overrides,
    }


def attempts(*calls: tuple) -> list[dict]:
    """Build time-ordered response rows from `(endpoint, params, status, body)`. List bodies are serialized as JSON."""
    return [
        {
            "response_id": index,
            "base_url": SERVICE,
            "endpoint": endpoint,
            "params": params,
            "fetched_at": at(index),
            "status": status,
            "body": json.dumps(body) if isinstance(body, list) else body,
        }
        for index, (endpoint, params, status, body) in enumerate(calls)
    ]


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FOLDER_TABLES[name]))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), FOLDER_TABLES[name])


def write_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a data folder of Parquet tables. Omitted tables are written empty."""
    for name in FOLDER_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
