"""Load the reference SQL (DuckDB dialect) that defines a job's output from the ``sql`` directory of its package."""

from __future__ import annotations

import re
from importlib.resources import files

# Shared views over the raw tables, in dependency order: each may reference those listed before it.
_SHARED_VIEWS = (
    "indicator_rows",
    "linked_people",
    "timed_shifts",
    "timed_observations",
    "live_observations",
    "upload_lines",
    "upload_headers",
    "upload_records",
)


def load_sql(package: str, name: str) -> str:
    """Load the statement ``name`` from ``package``, prepending the shared views it depends on as CTEs."""
    statement = _read_sql_file(package, name)
    ctes: list[str] = []
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{view} AS (\n{_read_sql_file('kerbside.sources', view)})")
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
