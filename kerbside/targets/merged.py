"""Merge-on-read tables, whose write cost depends on the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.targets.folder import FolderTarget


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table stored as one reduced delta per batch. A merge never reads or rewrites earlier deltas.

    ``combine`` reduces rows to their current state, and must accept its own output: reads apply it across all deltas,
    and :meth:`compact` replaces them with the result. If ``sort_by`` is set, each delta is sorted by those columns so
    that filters on them benefit from data skipping.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    sort_by: Sequence[str] = ()

    def merge(
        self, target: FolderTarget, rows: DataFrame, batch: int | None = None
    ) -> None:
        """Reduce ``rows`` and append them as a delta. Streams pass their ``batch`` ID to make retries idempotent."""
        delta_df = self.combine(rows)
        target.append(
            self.name, delta_df.sort(*self.sort_by) if self.sort_by else delta_df, batch
        )

    def read(self, target: FolderTarget) -> DataFrame:
        """Return the table's current state by combining all deltas."""
        return self.combine(target.read(self.name))

    def compact(self, target: FolderTarget, sort_by: Sequence[str] = ()) -> None:
        """Compact all deltas into one. Must only run between batches."""
        target.compact(self.name, sort_by or self.sort_by, fold=self.combine)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Used as the ``combine`` function for tables with set semantics."""
    return rows.distinct()
