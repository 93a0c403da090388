"""Common interface for the targets that jobs write tables to."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.actions import run_concurrently


class Target(ABC):
    """A storage backend for named tables."""

    spark: SparkSession

    @abstractmethod
    def overwrite(self, table: str, df: DataFrame) -> int | None:
        """Create the table, or replace its data and schema. Return the row count if the write had to compute it."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append the rows atomically, creating the table if it does not exist."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    def count(self, table: str) -> int:
        """Return the table's row count."""
        return self.read(table).count()

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. The writes do not share a transaction."""
        run_concurrently(
            self.spark,
            [partial(self.overwrite, table, df) for table, df in tables.items()],
        )


def validate_table_name(table: str) -> str:
    """Reject table names that could allow path traversal or SQL injection."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table, re.ASCII):
        raise ValueError(f"not a valid table name: {table!r}")
    return table
