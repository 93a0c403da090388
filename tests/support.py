"""Shared test helpers for comparing results with SQL and writing small tables and extracts."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbside.sources.layouts import RAW_TABLES

DEFAULT_RECEIVED_AT = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write raw tables as Parquet files. Omitted columns are null, except ``received_at``, which has a default."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in RAW_TABLES[name].items()
            }
        )
        records = [{"received_at": DEFAULT_RECEIVED_AT, **row} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(
    path: Path, header: Sequence[str], rows: Iterable[Sequence], line_end: str = "\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


def format_observation_time(
    seconds: int, base_time: datetime = datetime(2024, 3, 9)
) -> str:
    return (base_time + timedelta(seconds=seconds)).strftime("%Y-%b-%d %H:%M:%S")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a simple filtered scan and return the number of rows read after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total shuffle records written. A reused exchange is counted once."""
    df.collect()
    rows_by_exchange = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            rows_by_exchange[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return sum(rows_by_exchange.values())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {expected.columns} {types}"
        assert_same_rows(df.collect(), expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (0,) if value is None else (2,)
        return 1, float(f"{value:.9g}") if isinstance(value, float) else value

    return sorted(
        rows,
        key=lambda row: [
            sort_key(row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ],
    )


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
