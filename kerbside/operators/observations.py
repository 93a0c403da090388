"""Time-and-motion observations: master and task tables, timestamp parsing and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.tasks import primary_task, secondary_task
from kerbside.functions.times import (
    HOUR,
    OBSERVATION_TIME,
    parse_seconds,
    parse_timestamp,
)
from kerbside.operators.columns import compute_once
from kerbside.operators.ordered import forward_fill
from kerbside.operators.versions import get_latest_records
from kerbside.sources.tables import read_table


@dataclass(frozen=True)
class TaskTypes:
    """The ``task_type`` labels an extract uses for conversation topics and timed activities."""

    topic: str = "TOPIC"
    activity: str = "STOPWATCH"


DEFAULT_TASK_TYPES = TaskTypes()

# Null-safe SQL predicate for records deleted by their observer.
IS_DELETED = "action <=> 'Delete'"

# Null-safe SQL predicates for conversation topics and timed activities.
IS_TOPIC = f"task_type <=> '{DEFAULT_TASK_TYPES.topic}'"
IS_ACTIVITY = f"task_type <=> '{DEFAULT_TASK_TYPES.activity}'"

# Source columns included in the master table.
MASTER_COLUMNS = (
    "action",
    "id",
    "start_time",
    "end_time",
    "hour_of_day",
    "duration_sec",
    "duration_hhmmss",
    "observer",
    "observed",
    "location",
)

LOCATION_LOOKBACK_SECONDS = 6 * HOUR

# Prefer the most recently received version. On ties, prefer deletions, then edits, then the original.
_VERSION_PRECEDENCE = (
    "received_at",
    IS_DELETED,
    "origstarttime IS NOT NULL",
    "start_time",
    "end_time",
    "observer",
    "task",
)


def read_observations(
    spark: SparkSession, data_dir: str, task_types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Read raw observations, mapping ``task_types`` to the default labels. Other task types may become null."""
    raw_df = read_table(spark, data_dir, "observations")
    if task_types == DEFAULT_TASK_TYPES:
        return raw_df
    raw_type = F.col("task_type")
    normalized_type = F.when(
        raw_type == task_types.topic, DEFAULT_TASK_TYPES.topic
    ).when(raw_type == task_types.activity, DEFAULT_TASK_TYPES.activity)
    return raw_df.withColumn("task_type", normalized_type)


def master_rows(observations: DataFrame) -> DataFrame:
    """Build the master table: one row per record, with parsed start and end timestamps."""
    return observations.select(
        *MASTER_COLUMNS,
        parse_timestamp("start_time", OBSERVATION_TIME).alias("start_time_converted"),
        parse_timestamp("end_time", OBSERVATION_TIME).alias("end_time_converted"),
    )


def task_rows(observations: DataFrame) -> DataFrame:
    """Build the task table: one row per record, with the first two levels of its task path."""
    task_levels = [
        primary_task("task").alias("primary_task"),
        secondary_task("task").alias("secondary_task"),
    ]
    return observations.select("action", "id", "observer", *task_levels)


MASTER_TABLE = "TANDM_MASTER"
TASK_TABLE = "TANDM_TASK"
OBSERVATION_TABLES = {MASTER_TABLE: master_rows, TASK_TABLE: task_rows}


def with_start_seconds(observations: DataFrame) -> DataFrame:
    """Add ``start_at`` in seconds, or null if ``start_time`` cannot be parsed."""
    return compute_once(
        observations, {"start_at": parse_seconds("start_time", OBSERVATION_TIME)}
    )


def with_start_and_end_seconds(observations: DataFrame) -> DataFrame:
    """Add ``start_at`` and ``end_at`` in seconds. Unparseable times become null."""
    time_exprs = {
        f"{boundary}_at": parse_seconds(f"{boundary}_time", OBSERVATION_TIME)
        for boundary in ("start", "end")
    }
    return compute_once(observations, time_exprs)


def filter_valid_times(observations: DataFrame) -> DataFrame:
    """Add ``start_at`` and ``end_at``, keeping only records where both can be parsed."""
    return with_start_and_end_seconds(observations).filter(
        "start_at IS NOT NULL AND end_at IS NOT NULL"
    )


def filter_live_observations(observations: DataFrame) -> DataFrame:
    """Apply :func:`filter_valid_times` to non-deletion rows with an observer. Other rows of a deleted id are kept."""
    return filter_valid_times(
        observations.filter(f"observer IS NOT NULL AND NOT {IS_DELETED}")
    )


def latest_versions(observations: DataFrame) -> DataFrame:
    """Return the latest version of each non-null id, which may be a deletion."""
    return get_latest_records(
        observations.filter("id IS NOT NULL"), ["id"], _VERSION_PRECEDENCE
    )


def get_current_observations(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each record's latest version unless it is a deletion, with ``columns`` and the deduplication columns."""
    dedup_cols = (
        "id",
        "received_at",
        "action",
        "origstarttime",
        "start_time",
        "end_time",
        "observer",
        "task",
    )
    return latest_versions(observations.select(*dedup_cols, *columns)).filter(
        f"NOT {IS_DELETED}"
    )


def forward_fill_location(
    observations: DataFrame, lookback_seconds: int = LOCATION_LOOKBACK_SECONDS
) -> DataFrame:
    """Forward-fill a null ``location`` with the observer's latest location within ``lookback_seconds``.

    Requires ``start_at``. Adds ``location_source``: ``own``, ``carried`` or ``none``.
    """
    return forward_fill(
        observations, "observer", "start_at", "location", lookback_seconds
    ).selectExpr(
        "* EXCEPT (location, carried)",
        "coalesce(location, carried) AS location",
        "CASE WHEN location IS NOT NULL THEN 'own' WHEN carried IS NOT NULL THEN 'carried' ELSE 'none' END"
        " AS location_source",
    )
