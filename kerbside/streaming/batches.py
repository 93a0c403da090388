"""Helpers for ``foreachBatch`` streams, with checkpoints stored alongside the output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.actions import cached
from kerbside.targets import FolderTarget, MergedTable

log = logging.getLogger(__name__)

ApplyBatch = Callable[[FolderTarget, DataFrame, int], None]

# Limits on the fixed-width buckets used to group a batch's values, and on the ranges in the resulting predicate.
_MAX_BUCKETS = 4096
_MAX_RANGES = 64


def start_foreach_batch_stream(
    stream: DataFrame,
    target: FolderTarget,
    name: str,
    apply_batch: ApplyBatch,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` in ``target`` if one exists.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes the available data
    and stops. After a failure Spark replays the last batch with the same id, which the tables use for idempotency.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            apply_batch(target, batch_df, batch_id)
        log.info("%s has applied batch %d", name, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{target.root}/_progress/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def read_table_or_empty(
    target: FolderTarget, table: MergedTable, like: DataFrame
) -> DataFrame:
    """Read the table parts written by earlier batches, or return an empty DataFrame with the schema of ``like``."""
    return target.read(table.name) if target.exists(table.name) else like.limit(0)


def build_range_predicate(batch_df: DataFrame, column: str, step: int = 1) -> str:
    """Build a SQL predicate covering the non-null values of a batch's integer column.

    The predicate has at most ``_MAX_RANGES`` ranges, split at the largest gaps wider than ``step``. Spark pushes them
    down to the Parquet reader, so a table sorted by that column is only scanned where it overlaps the batch.
    """
    values = batch_df.select(column).dropna()
    min_value, max_value = values.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return "false"
    buckets = values.groupBy(
        F.expr(f"{column} div {(max_value - min_value) // _MAX_BUCKETS + 1}")
    ).agg(F.min(column), F.max(column))
    _, bucket_mins, bucket_maxes = zip(*sorted(buckets.collect()))
    gaps = sorted(
        ((bucket_mins[i] - bucket_maxes[i - 1], i) for i in range(1, len(bucket_mins))),
        reverse=True,
    )
    split_indices = sorted(i for width, i in gaps[: _MAX_RANGES - 1] if width > step)
    ranges = zip([0, *split_indices], [*split_indices, len(bucket_mins)])
    return " OR ".join(
        f"{column} BETWEEN {bucket_mins[start]} AND {bucket_maxes[stop - 1]}"
        for start, stop in ranges
    )
