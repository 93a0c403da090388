"""Versioned Parquet tables stored under a root directory.

Every write goes to a new directory ``<root>/<TABLE>/data-<id>`` and then commits a small versioned manifest that
lists the table's data directories. A failed write therefore leaves the previous version intact, and a job may
read the table that it is overwriting. Files are never deleted; :meth:`FolderTarget.superseded_files` lists
candidates for a retention job to remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.files import FileSystem
from kerbside.targets.base import Target, validate_table_name
from kerbside.workspace import make_scratch_path


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Version 0 means the table has never been written."""

    version: int = 0
    paths: list[str] = field(default_factory=list)
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    batch: int | None = None

    def includes(self, batch: int | None) -> bool:
        """Return whether the micro-batch is already committed. A stream only ever replays its last batch."""
        if batch is None or self.batch is None:
            return False
        if batch < self.batch:
            raise RuntimeError(
                f"got batch {batch} after batch {self.batch}: the stream has lost its saved progress"
            )
        return batch == self.batch


class FolderTarget(Target):
    """Parquet tables under ``root``, which on a cluster must be on storage shared by all executors.

    Streams pass their ``batch`` ID with each write, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def __repr__(self) -> str:
        return f"FolderTarget({self.root!r})"

    def exists(self, table: str) -> bool:
        return self._files.exists(self._manifest_path(table, 1))

    def read(self, table: str) -> DataFrame:
        manifest = self._written_manifest(table)
        paths = [f"{self._folder(table)}/{path}" for path in manifest.paths]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def overwrite(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(
            table, df, self._manifest(table), keep=[], partition_by=partition_by
        )

    def append(self, table: str, df: DataFrame, batch: int | None = None) -> None:
        manifest = self._manifest(table)
        if not manifest.includes(batch):
            self._amend(table, df, manifest, manifest.paths, batch)

    def compact(
        self,
        table: str,
        sort_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply ``fold`` and rewrite the table into evenly sized files, preserving the last committed batch ID."""
        manifest = self._written_manifest(table)
        df = fold(self.read(table))
        self._amend(
            table,
            df.sort(*sort_by) if sort_by else df.hint("rebalance"),
            manifest,
            keep=[],
            batch=None,
        )

    def paths(self, table: str) -> list[str]:
        """Return the current version's data directories, for tools that read Parquet directly."""
        return [
            f"{self._folder(table)}/{path}"
            for path in self._written_manifest(table).paths
        ]

    def superseded_files(self, table: str) -> list[str]:
        """List files not referenced by the current version, including those of an in-progress write."""
        current_paths = set(self._written_manifest(table).paths)
        files = map(
            _to_relative_path, self._files.glob(f"{self._folder(table)}/data-*/[^_.]*")
        )
        return sorted(
            f"{self._folder(table)}/{path}"
            for path in files
            if current_paths.isdisjoint({path, dirname(path)})
        )

    def _amend(
        self,
        table: str,
        df: DataFrame,
        manifest: _Manifest,
        keep: list[str],
        batch: int | None,
    ) -> None:
        if manifest.partition_by:
            raise ValueError(f"{table} is partitioned and can only be overwritten")
        if manifest.schema:
            stored_schema = StructType.fromJson(manifest.schema)
            if dict(df.dtypes) != {
                column.name: column.dataType.simpleString() for column in stored_schema
            }:
                raise ValueError(
                    f"{table} has {stored_schema.simpleString()}, not {df.schema.simpleString()}"
                )
            df = df.select(*stored_schema.names)
        self._write(
            table, df, manifest, keep, batch=manifest.batch if batch is None else batch
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        previous: _Manifest,
        keep: list[str],
        partition_by: Sequence[str] = (),
        batch: int | None = None,
    ) -> None:
        data_dir = f"data-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._folder(table)}/{data_dir}", partitionBy=list(partition_by) or None
        )
        manifest = _Manifest(
            previous.version + 1,
            [*keep, data_dir],
            df.schema.jsonValue(),
            list(partition_by),
            batch,
        )
        self._files.publish_text(
            self._manifest_path(table, manifest.version), json.dumps(asdict(manifest))
        )

    def _manifest(self, table: str) -> _Manifest:
        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(table, version))

        # Versions are contiguous, so a binary search avoids listing every manifest of a long-running stream.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return _Manifest()
        return _Manifest(
            **json.loads(
                self._files.read_text(self._manifest_path(table, latest_version))
            )
        )

    def _written_manifest(self, table: str) -> _Manifest:
        manifest = self._manifest(table)
        if not manifest.version:
            raise LookupError(f"no table {table} in {self.root}")
        return manifest

    def _manifest_path(self, table: str, version: int) -> str:
        return f"{self._folder(table)}/_versions/{version:08d}.json"

    def _folder(self, table: str) -> str:
        return f"{self.root}/{validate_table_name(table)}"


def _to_relative_path(path: str) -> str:
    return "/".join(path.split("/")[-2:])


def scratch_target(spark: SparkSession, purpose: str) -> FolderTarget:
    """Create an empty target in shared scratch storage, for jobs whose caller does not supply one."""
    return FolderTarget(spark, make_scratch_path(spark, purpose))
