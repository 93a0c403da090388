"""Resumable loads that write only the incomplete tables when restarted after an interruption.

A journal table in the target records which tables are complete for which input. A table is marked as pending before
it is written and as complete only after the write finishes, so a partially written table never counts as complete.
All other loads also mark the tables they overwrite as pending.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.actions import cached
from kerbside.operators.columns import union_all
from kerbside.plans.journal import LoadJournal
from kerbside.plans.loads import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    DatasetStats,
    read_feed,
    get_table_transforms,
    write_table,
)
from kerbside.sources.extracts import Extract
from kerbside.sources.tables import create_small_dataframe
from kerbside.targets import Target

log = logging.getLogger(__name__)

_COMPLETED_TABLES_SCHEMA = (
    "table_name string, finished_in_run int, column_count int, row_count bigint"
)


def fingerprint(
    spark: SparkSession, extract: Extract, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> str:
    """Hash an extract's read and load options together with its file paths, sizes and modification times."""
    files_df = spark.read.format("binaryFile").load(extract.path)
    digest = F.bit_xor(
        F.xxhash64(
            "path", "length", "modificationTime", F.lit(repr((extract, options)))
        )
    )
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def resume_load(
    feed: str,
    extract: Extract,
    target: Target,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[DatasetStats]:
    """Sequentially write the feed's tables that are incomplete for this input and return their statistics."""
    current_fingerprint = fingerprint(target.spark, extract, options)
    journal = LoadJournal(target, feed)
    completed_tables = {
        state.table_name
        for state in journal.states
        if state.complete and state.fingerprint == current_fingerprint
    }
    pending = {
        table: transform
        for table, transform in get_table_transforms(feed, options).items()
        if table not in completed_tables
    }
    if not pending:
        log.info("all tables of %s are complete", feed)
        return []

    table_stats = []
    with cached(read_feed(target.spark, feed, extract, options)) as source_df:
        journal.note(pending, complete=False)
        for table, transform in pending.items():
            table_stats.append(write_table(target, table, transform(source_df)))
            journal.note([table], complete=True, fingerprint=current_fingerprint)
            log.info("wrote %s", table_stats[-1])
    return table_stats


def describe_completed_tables(feed: str, target: Target) -> DataFrame:
    """Return ``finished_in_run``, ``column_count`` and ``row_count`` for each of the feed's completed tables."""
    summary_dfs = [create_small_dataframe(target.spark, [], _COMPLETED_TABLES_SCHEMA)]
    for state in LoadJournal(target, feed).states:
        if state.complete:
            table_df = target.read(state.table_name)
            metadata = {
                "table_name": state.table_name,
                "finished_in_run": state.run,
                "column_count": len(table_df.columns),
            }
            literals = [F.lit(value).alias(name) for name, value in metadata.items()]
            summary_dfs.append(
                table_df.select(*literals, F.count("*").alias("row_count"))
            )
    return union_all(summary_dfs)
