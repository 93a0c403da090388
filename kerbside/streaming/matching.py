"""Match observations to the shifts during which they started, regardless of arrival order.

Both sides of the join are stored as narrow state tables sorted by time. Each micro-batch joins its rows with the
other side's rows for the same days, and never reads the stored matches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.actions import run_concurrently
from kerbside.functions.times import DAY, HOUR, period_start
from kerbside.operators.intervals import with_periods
from kerbside.operators.joins import salted_join
from kerbside.operators.observations import with_start_seconds
from kerbside.operators.shifts import filter_valid_shifts
from kerbside.streaming.batches import (
    start_foreach_batch_stream,
    read_table_or_empty,
    build_range_predicate,
)
from kerbside.targets import FolderTarget, MergedTable, distinct_rows

MATCHES = MergedTable("SHIFT_OBSERVATION_MATCHES", distinct_rows)
SHIFT_HOURS = MergedTable("MATCHED_SHIFT_HOURS", distinct_rows, sort_by=["hour"])
OBSERVATION_STARTS = MergedTable(
    "MATCHED_OBSERVATION_STARTS", distinct_rows, sort_by=["hour", "observation_id"]
)

_JOIN_KEYS = ("site", "hour")
_MATCH_KEYS = ("shift_report_id", "observation_id")
_SHIFT_COLUMNS = ("shift_report_id", *_JOIN_KEYS, "start_at", "end_at")
_OBSERVATION_COLUMNS = ("observation_id", *_JOIN_KEYS, "at")


def start_matching(
    reports: DataFrame,
    observations: DataFrame,
    target: FolderTarget,
    interval: str | None = None,
) -> StreamingQuery:
    """Join the two streams and store distinct (shift, observation) pairs. Any version of either record can match."""
    shifts = filter_valid_shifts(
        reports.filter("shift_report_id IS NOT NULL AND site IS NOT NULL")
    )
    shift_hours = with_periods(shifts, HOUR, "hour").select(*_SHIFT_COLUMNS)
    starts = (
        with_start_seconds(
            observations.filter("id IS NOT NULL AND location IS NOT NULL")
        )
        .filter("start_at IS NOT NULL")
        .selectExpr("id AS observation_id", "location AS site", "start_at AS at")
        .withColumn("hour", period_start("at", HOUR))
    )
    combined_df = shift_hours.unionByName(starts, allowMissingColumns=True)
    return start_foreach_batch_stream(
        combined_df, target, "shift-matching", _match_batch, interval
    )


def _match_batch(target: FolderTarget, rows: DataFrame, batch: int) -> None:
    shift_hours = (
        rows.filter(F.isnotnull("shift_report_id")).select(*_SHIFT_COLUMNS).distinct()
    )
    starts = (
        rows.filter(F.isnotnull("observation_id"))
        .select(*_OBSERVATION_COLUMNS)
        .distinct()
    )
    day_predicate = build_range_predicate(rows, "hour", step=DAY)
    stored_hours = read_table_or_empty(target, SHIFT_HOURS, like=shift_hours).filter(
        day_predicate
    )
    stored_starts = read_table_or_empty(target, OBSERVATION_STARTS, like=starts).filter(
        day_predicate
    )

    matches = _pairs(starts, stored_hours.union(shift_hours)).union(
        _pairs(stored_starts, shift_hours)
    )
    updates = [
        (MATCHES, matches),
        (SHIFT_HOURS, shift_hours),
        (OBSERVATION_STARTS, starts),
    ]
    run_concurrently(
        target.spark, [partial(table.merge, target, df, batch) for table, df in updates]
    )


def _pairs(starts: DataFrame, shift_hours: DataFrame) -> DataFrame:
    return (
        salted_join(starts, shift_hours, _JOIN_KEYS)
        .filter("start_at <= at AND at < end_at")
        .select(*_MATCH_KEYS)
    )
