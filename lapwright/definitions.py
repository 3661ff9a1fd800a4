"""Reference SQL definitions of the jobs, used to cross-check their results in DuckDB.

Each package stores its definitions in a `sql` folder, one file per relation. They favour readability
over scalability, and may reference one another by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by relation name."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def build_duckdb_sql(name: str) -> str:
    """Build a relation's query with its dependencies as CTEs. Expects views named after a data folder's tables."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(statements()[relation]):
            if dependency in statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = statements()[relation]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{relation} AS (\n{query}\n)" for relation, query in ctes.items()
    )
    return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM {name}"
