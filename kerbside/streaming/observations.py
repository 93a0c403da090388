"""Streaming jobs that load the two observation tables and sessionize observations by observer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.actions import run_concurrently
from kerbside.functions.times import MINUTE, as_timestamp
from kerbside.operators.intervals import merge_sessions
from kerbside.operators.observations import (
    IS_TOPIC,
    MASTER_COLUMNS,
    OBSERVATION_TABLES,
    with_start_seconds,
)
from kerbside.plans.loads import mark_tables_incomplete
from kerbside.streaming.batches import start_foreach_batch_stream
from kerbside.targets import FolderTarget, MergedTable

# Maximum gap between consecutive start times within a session.
SESSION_GAP = 30 * MINUTE

_SESSION_COUNT_COLUMNS = ("row_count", "topic_rows")

SESSIONS = MergedTable(
    "OBSERVER_SESSIONS",
    partial(
        merge_sessions, key="observer", gap=SESSION_GAP, counts=_SESSION_COUNT_COLUMNS
    ),
)


def start_observation_load(
    observations: DataFrame, target: FolderTarget, interval: str | None = None
) -> StreamingQuery:
    """Append each streamed observation to the master and task tables exactly once."""
    mark_tables_incomplete(target, OBSERVATION_TABLES)
    return start_foreach_batch_stream(
        observations.select(*MASTER_COLUMNS, "task"),
        target,
        "observation-load",
        _append_batch,
        interval,
    )


def _append_batch(target: FolderTarget, rows: DataFrame, batch: int) -> None:
    appends = [
        partial(target.append, table, transform(rows), batch)
        for table, transform in OBSERVATION_TABLES.items()
    ]
    run_concurrently(target.spark, appends)


def start_sessions(
    observations: DataFrame, target: FolderTarget, interval: str | None = None
) -> StreamingQuery:
    """Sessionize a stream of observations by observer. A late-arriving row can merge two sessions."""
    valid_df = with_start_seconds(observations).filter(
        "observer IS NOT NULL AND start_at IS NOT NULL"
    )
    single_row_sessions = valid_df.selectExpr(
        "observer",
        "start_at",
        "start_at AS end_at",
        "1L AS row_count",
        f"bigint({IS_TOPIC}) AS topic_rows",
    )
    return start_foreach_batch_stream(
        single_row_sessions, target, "observer-sessions", SESSIONS.merge, interval
    )


def observer_sessions(target: FolderTarget) -> DataFrame:
    """Return the current state of all sessions, including open ones."""
    timestamp_columns = [
        as_timestamp("start_at").alias("first_start"),
        as_timestamp("end_at").alias("last_start"),
    ]
    return SESSIONS.read(target).select(
        "observer", *timestamp_columns, *_SESSION_COUNT_COLUMNS
    )
