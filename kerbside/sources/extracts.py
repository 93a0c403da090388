"""Read CSV extracts with a header row into typed columns with normalised names."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kerbside.functions.csv_text import CELL_TYPES, cell_type_rank, has_valid_quoting
from kerbside.functions.names import normalize_name
from kerbside.operators.columns import resolve_columns, select_headers
from kerbside.sources.layouts import Layout

_LINE_SEPARATORS = ("\n", "\r\n", "\r")


class _FileGroup(NamedTuple):
    """Files that share parser options: multiline mode if ``line_end`` is set, otherwise splittable line-based mode."""

    line_end: str | None
    condition: Column | None = None


@dataclass(frozen=True)
class Extract:
    """A CSV file, or a directory or glob of CSV files with the same header. Strings are read as is, or null if empty.

    A quick initial scan detects files with multiline fields. Each of those is read by a single task, while all others
    are split across tasks. Set ``multiline=False`` to skip that scan if there are no multiline fields.
    ``strict`` fails the job on a record that does not match the schema; otherwise malformed values become null.
    ``infer_types`` ignores the declared types and infers them from the data.
    """

    path: str
    multiline: bool = True
    strict: bool = True
    infer_types: bool = False

    def read(
        self, spark: SparkSession, layout: Layout, headers: Sequence[str] = ()
    ) -> DataFrame:
        """Read the records with normalised column names, selecting only the raw ``headers`` if any are given."""
        return _union_scans(self.read_scans(spark, layout, headers))

    def read_scans(
        self, spark: SparkSession, layout: Layout, headers: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Like :meth:`read`, but return one DataFrame per file group so that Spark's ``_metadata`` stays accessible."""
        header = self.header(spark)
        # Validate column names first, since the remaining steps may scan the data.
        resolve_columns(header, headers)
        return [
            select_headers(scan, headers) for scan in self._scans(spark, header, layout)
        ]

    def read_raw(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """Read the records with their raw headers. Column types missing from ``layout`` are inferred in one pass."""
        return _union_scans(self._scans(spark, self.header(spark), layout))

    def read_stream(
        self, spark: SparkSession, layout: Layout, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and new files. At least one file must exist to detect the header and line separator."""
        header = self.header(spark)
        group = _FileGroup(
            self._file_shapes(spark).first().line_end if self.multiline else None
        )
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return select_headers(
            self._scan(
                reader, group, header, self._types(spark, [group], header, layout)
            )
        )

    def header(self, spark: SparkSession) -> list[str]:
        """Return the raw header names. Spark's own header handling would mask duplicates by adding suffixes."""
        first_line = spark.read.text(self.path).filter("value <> ''").first()
        if first_line is None:
            raise ValueError(f"no header line in {self.path}")
        return next(csv.reader([first_line.value]))

    def _scans(
        self, spark: SparkSession, header: Sequence[str], layout: Layout
    ) -> list[DataFrame]:
        groups = self._kinds_of_files(spark) if self.multiline else [_FileGroup(None)]
        types = self._types(spark, groups, header, layout)
        return [self._scan(spark.read, group, header, types) for group in groups]

    def _kinds_of_files(self, spark: SparkSession) -> list[_FileGroup]:
        """Group the files by parser options. Paths are collected to the driver, as in Spark's own file listing."""
        paths_by_sep: dict[str | None, list[str]] = {}
        for file in self._file_shapes(spark).collect():
            paths_by_sep.setdefault(
                None if file.splittable else file.line_end, []
            ).append(file.path)
        if len(paths_by_sep) == 1:
            return [_FileGroup(*paths_by_sep)]
        return [
            _FileGroup(sep, F.col("_metadata.file_path").isin(paths))
            for sep, paths in paths_by_sep.items()
        ]

    def _file_shapes(self, spark: SparkSession) -> DataFrame:
        """Detect each file's ``line_end`` from its first line, and whether it is ``splittable`` (a record per line)."""
        lines = spark.read.text(self.path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("path"),
            F.when(
                F.col("_metadata.file_block_start") == 0,
                F.monotonically_increasing_id(),
            ).alias("number"),
            F.expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
            ),
            F.col("value").endswith("\r").cast("int").alias("ends_in_return"),
        )
        line = F.col("line")
        # In line-based mode, Spark would also split on a lone carriage return and skip whitespace-only records.
        is_record = (
            has_valid_quoting(line)
            & ~line.contains("\r")
            & ((line >= "!") | ~line.rlike(r"\A[\x00-\x20]++\z"))
        )
        sep_index = F.min_by(
            F.when(line.contains("\r"), 2).otherwise(F.col("ends_in_return")), "number"
        )
        return lines.groupBy("path").agg(
            F.lit(list(_LINE_SEPARATORS))[sep_index].alias("line_end"),
            F.bool_and(is_record).alias("splittable"),
        )

    def _types(
        self,
        spark: SparkSession,
        groups: Sequence[_FileGroup],
        header: Sequence[str],
        layout: Layout,
    ) -> list[str]:
        """Return each column's declared type, or infer the narrowest type that fits all of its values."""
        declared_types = {} if self.infer_types else layout
        types = [
            declared_types.get(normalize_name(name, i)) if name else "string"
            for i, name in enumerate(header)
        ]
        if untyped_indices := [i for i, data_type in enumerate(types) if not data_type]:
            raw_df = _union_scans(
                [
                    self._scan(spark.read, group, header, ["string"] * len(header))
                    for group in groups
                ]
            )
            positional_df = raw_df.toDF(*(f"_{i}" for i in range(len(header))))
            ranks = positional_df.agg(
                *(F.max(cell_type_rank(F.col(f"_{i}"))) for i in untyped_indices)
            ).first()
            for i, rank in zip(untyped_indices, ranks):
                types[i] = "string" if rank is None else CELL_TYPES[rank]
        return types

    def _scan(
        self, reader, group: _FileGroup, header: Sequence[str], types: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromDDL(
            ", ".join(f"_c{i} {data_type}" for i, data_type in enumerate(types))
        )
        # Spark can validate each file's header against the schema only if the names are unique, ignoring case.
        has_unique_names = len({name.lower() for name in header}) == len(header)
        if has_unique_names:
            schema = StructType(
                [
                    StructField(name, field.dataType)
                    for name, field in zip(header, schema)
                ]
            )
        records = reader.schema(schema).csv(
            self.path,
            header=True,
            enforceSchema=not has_unique_names,
            mode="FAILFAST" if self.strict else "PERMISSIVE",
            multiLine=group.line_end is not None,
            lineSep=group.line_end,
            escape='"',
            # The default for this option would drop NUL characters from quoted fields.
            charToEscapeQuoteEscaping='"',
        )
        return (
            records if group.condition is None else records.filter(group.condition)
        ).toDF(*header)


def _union_scans(scans: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, scans)
