"""Storage backends for output tables: a relational database or a directory of Parquet files."""

from kerbside.targets.base import Target
from kerbside.targets.folder import FolderTarget, scratch_target
from kerbside.targets.merged import MergedTable, distinct_rows

__all__ = ["FolderTarget", "MergedTable", "Target", "distinct_rows", "scratch_target"]
