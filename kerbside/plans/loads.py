"""Full loads: each reads one CSV extract and overwrites the tables derived from it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.actions import cached, run_concurrently
from kerbside.operators.columns import select_headers, union_all
from kerbside.operators.families import FAMILY_TABLES, select_family
from kerbside.operators.indicators import (
    rollup_with_absent,
    filter_present,
    rollup,
    standardize_indicator_columns,
)
from kerbside.operators.observations import IS_DELETED, OBSERVATION_TABLES
from kerbside.operators.profiling import profile_tables
from kerbside.operators.shifts import (
    CONVERTED_TIMES,
    SHIFT_TABLE,
    shift_measures,
    with_converted_times,
)
from kerbside.plans.journal import LoadJournal
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import FEEDS, INDICATORS, Indicator, Layout
from kerbside.targets import Target
from kerbside.workspace import materialize

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_ROLLUP_TABLES = {indicator.rollup_table: indicator for indicator in INDICATORS}


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default load behavior.

    ``drop_deleted`` filters out observation rows whose action is Delete. ``one_row_per_report`` computes the start and
    end of each shift report per row; by default they are joined on id, which fans out rows with duplicate ids.
    """

    drop_deleted: bool = False
    one_row_per_report: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class DatasetStats:
    """Row count and schema of a source extract or an output table."""

    name: str
    row_count: int
    schema: StructType

    def __str__(self) -> str:
        columns = ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in self.schema
        )
        return f"{self.name}: {self.row_count} rows ({columns})"


@dataclass(frozen=True)
class LoadReport:
    """Input and output statistics for one load."""

    extract: DatasetStats
    tables: Sequence[DatasetStats]


def get_table_transforms(
    feed: str, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> Mapping[str, Transform]:
    """Map each of a feed's tables to the transform that builds it. There are fifteen tables across all feeds."""
    transforms_by_feed = {
        "patients": {
            table: partial(select_family, family=family)
            for table, family in FAMILY_TABLES.items()
        },
        "shift_reports": {
            SHIFT_TABLE: (
                with_converted_times if options.one_row_per_report else shift_measures
            )
        },
        "observations": OBSERVATION_TABLES,
    }
    for indicator in INDICATORS:
        transforms_by_feed[indicator.feed] = {
            indicator.detail_table: lambda df: df,
            indicator.rollup_table: partial(rollup, indicator=indicator),
        }
    return transforms_by_feed[feed]


def read_feed(
    spark: SparkSession,
    feed: str,
    extract: Extract,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Read a feed's extract, optionally filtering out deleted observations."""
    source_df = extract.read(spark, FEEDS[feed])
    return (
        source_df.filter(f"NOT {IS_DELETED}")
        if feed == "observations" and options.drop_deleted
        else source_df
    )


def load_feed(
    feed: str,
    extract: Extract,
    target: Target,
    tables: Collection[str] | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadReport:
    """Load a feed's extract into all of its tables, or only those listed in ``tables``.

    The files are parsed once: the records are cached if they are needed more than once.
    """
    transforms = _select_tables(get_table_transforms(feed, options), tables)
    source_df = read_feed(target.spark, feed, extract, options)
    mark_tables_incomplete(target, transforms)
    if len(transforms) != 1 or SHIFT_TABLE in transforms:
        return _load_from_cache(feed, source_df, transforms, target)
    [(table, transform)] = transforms.items()
    if table in _ROLLUP_TABLES:
        return _load_rollup_only(source_df, _ROLLUP_TABLES[table], target)
    return _load_one_to_one_table(feed, source_df, table, transform(source_df), target)


def load_extracts(
    extracts: Mapping[str, Extract],
    target: Target,
    tables: Collection[str] | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[LoadReport]:
    """Load several feeds concurrently. If one load fails, its exception is raised after the others finish."""
    feed_by_table = _select_tables(
        {table: feed for feed in extracts for table in get_table_transforms(feed)},
        tables,
    )
    load_tasks = [
        partial(
            load_feed,
            feed,
            extract,
            target,
            [table for table in feed_by_table if feed_by_table[table] == feed],
            options,
        )
        for feed, extract in extracts.items()
        if feed in feed_by_table.values()
    ]
    return run_concurrently(target.spark, load_tasks)


def load_file(
    extract: Extract,
    target: Target,
    table: str,
    headers: Sequence[str] = (),
    layout: Layout | None = None,
    append: bool = False,
) -> LoadReport:
    """Overwrite or append to ``table`` from any extract, selecting columns by raw ``headers`` (all by default)."""
    source_df = extract.read_raw(target.spark, layout or {})
    selected_df = select_headers(source_df, headers)
    mark_tables_incomplete(target, [table])
    if not append:
        return _load_one_to_one_table(
            extract.path, source_df, table, selected_df, target
        )
    initial_count = target.count(table) if target.exists(table) else 0
    target.append(table, selected_df)
    table_stats = DatasetStats(table, target.count(table), selected_df.schema)
    return _log_report(
        LoadReport(
            DatasetStats(
                extract.path, table_stats.row_count - initial_count, source_df.schema
            ),
            [table_stats],
        )
    )


def mark_tables_incomplete(target: Target, tables: Collection[str]) -> None:
    """Mark tables incomplete in the journal so a resumed load does not skip them. Call before writing to them."""
    table_names = {table.upper() for table in tables}
    for feed in FEEDS:
        if not table_names.isdisjoint(get_table_transforms(feed)):
            journal = LoadJournal(target, feed)
            journal.note(
                table_names
                & {state.table_name for state in journal.states if state.complete},
                complete=False,
            )


def write_table(target: Target, table: str, rows: DataFrame) -> DatasetStats:
    """Overwrite a table and return its row count and schema."""
    row_count = target.overwrite(table, rows)
    return DatasetStats(
        table, target.count(table) if row_count is None else row_count, rows.schema
    )


def get_report_table_name(job: str) -> str:
    """Return the name of a job's output table."""
    return f"REPORT_{job.upper()}"


def _load_from_cache(
    feed: str, source_df: DataFrame, transforms: Mapping[str, Transform], target: Target
) -> LoadReport:
    with cached(source_df):
        source_stats = DatasetStats(feed, source_df.count(), source_df.schema)
        write_tasks = [
            partial(write_table, target, table, transform(source_df))
            for table, transform in transforms.items()
        ]
        report = _log_report(
            LoadReport(source_stats, run_concurrently(target.spark, write_tasks))
        )
    if SHIFT_TABLE in transforms:
        _log_sample_shift(target)
    return report


def _load_one_to_one_table(
    source_name: str, source_df: DataFrame, table: str, rows: DataFrame, target: Target
) -> LoadReport:
    """Write a table with one row per source record, reusing its row count as the extract's."""
    table_stats = write_table(target, table, rows)
    return _log_report(
        LoadReport(
            DatasetStats(source_name, table_stats.row_count, source_df.schema),
            [table_stats],
        )
    )


def _load_rollup_only(
    source_df: DataFrame, indicator: Indicator, target: Target
) -> LoadReport:
    """Write only the rollup table, counting source rows in the aggregation to avoid caching the whole extract."""
    rollup_df = materialize(
        rollup_with_absent(source_df, indicator), "indicator-groups"
    )
    table_stats = write_table(
        target,
        indicator.rollup_table,
        filter_present(rollup_df, indicator).drop("row_count"),
    )
    source_stats = DatasetStats(
        indicator.feed,
        rollup_df.agg(F.sum("row_count")).first()[0] or 0,
        source_df.schema,
    )
    return _log_report(LoadReport(source_stats, [table_stats]))


def _select_tables(available: Mapping, tables: Collection[str] | None) -> dict:
    unknown_tables = sorted(set(tables or ()) - set(available))
    if unknown_tables:
        raise ValueError(f"the given extracts do not make {', '.join(unknown_tables)}")
    return {
        table: value
        for table, value in available.items()
        if tables is None or table in tables
    }


def _log_report(report: LoadReport) -> LoadReport:
    log.info("read %s", report.extract)
    for table in report.tables:
        log.info("wrote %s", table)
    return report


def _log_sample_shift(target: Target) -> None:
    """Log one row's time columns for spot-checking the conversion. Free-text columns are not logged."""
    sample_columns = (
        "shift_report_id",
        "shift_report_date",
        "start_time",
        "end_time",
        *CONVERTED_TIMES,
    )
    log.info(
        "one row of %s: %s",
        SHIFT_TABLE,
        target.read(SHIFT_TABLE).select(*sample_columns).first(),
    )


def count_stored_rows(target: Target, reports: Iterable[LoadReport]) -> DataFrame:
    """Count the stored rows of each loaded table, returning ``table_name``, ``source_table`` and ``row_count``."""
    return union_all(
        target.read(table.name).select(
            F.lit(table.name).alias("table_name"),
            F.lit(report.extract.name).alias("source_table"),
            F.count("*").alias("row_count"),
        )
        for report in reports
        for table in report.tables
    )


def profile_stored_columns(target: Target, report: LoadReport) -> DataFrame:
    """Profile each stored column of a completed load: its position and its row, non-null and distinct counts."""
    profile_df = profile_tables(
        {table.name: target.read(table.name) for table in report.tables}
    )
    return profile_df.select(
        "table_name",
        "column_name",
        "column_position",
        "row_count",
        "non_null",
        "distinct_values",
    )


def read_stored_indicators(
    target: Target, tables: Mapping[str, Indicator]
) -> DataFrame:
    """Union indicator tables under standardized column names, tagging each row with its ``table_name``."""
    return union_all(
        standardize_indicator_columns(target.read(table), indicator).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, indicator in tables.items()
    )
