"""Persistent journal of each table's load status and input fingerprint."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Row

from kerbside.operators.versions import get_latest_records
from kerbside.sources.tables import create_small_dataframe
from kerbside.targets import Target

_JOURNAL_SCHEMA = "table_name string, run int, complete boolean, fingerprint string"


class LoadJournal:
    """A feed's load journal as of the start of a ``run``. Each feed has its own so feeds can load concurrently."""

    def __init__(self, target: Target, feed: str):
        self._target = target
        self._table = f"{feed.upper()}_LOAD_JOURNAL"
        self.states: list[Row] = []
        if target.exists(self._table):
            self.states = get_latest_records(
                target.read(self._table), ["table_name"], ["run", "complete"]
            ).collect()
        self.run = max((state.run for state in self.states), default=0) + 1

    def note(
        self, table_names: Collection[str], complete: bool, fingerprint: str = ""
    ) -> None:
        """Mark tables as pending, or as complete for the input with this fingerprint."""
        entries = [
            (table_name, self.run, complete, fingerprint) for table_name in table_names
        ]
        if entries:
            self._target.append(
                self._table,
                create_small_dataframe(self._target.spark, entries, _JOURNAL_SCHEMA),
            )
