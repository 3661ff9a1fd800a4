"""Test corpora: data folders with a `documents` table, each paired with its rows sorted by ID."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


class Corpus(NamedTuple):
    folder: str
    rows: list[tuple[int, str | None]]
