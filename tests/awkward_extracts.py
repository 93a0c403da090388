"""Write the synthetic edge-case tables as CSV extracts without using Spark."""

from datetime import datetime
from pathlib import Path

from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import FEEDS
from tests.awkward import generate_edge_case_tables
from tests.support import write_csv

TABLES = generate_edge_case_tables(seed=2)


def get_expected_loaded_rows(feed: str, columns) -> list[tuple]:
    """Return the rows expected after a load: unchanged, except that empty strings become null."""
    return [
        tuple(None if row.get(name) == "" else row.get(name) for name in columns)
        for row in TABLES[feed]
    ]


def write_extract(output_dir: Path, feed: str) -> Extract:
    header = [name.replace("_", " ").upper() for name in FEEDS[feed]]
    rows = [
        map(_to_csv_value, row) for row in get_expected_loaded_rows(feed, FEEDS[feed])
    ]
    return Extract(write_csv(output_dir / f"{feed}.csv", header, rows))


def _to_csv_value(value):
    if isinstance(value, datetime):
        return value.isoformat()
    return {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}.get(str(value), value)
