"""Incrementally maintain an indicator rollup from a stream of detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.indicators import filter_present, rollup
from kerbside.sources.layouts import Indicator
from kerbside.streaming.batches import start_foreach_batch_stream
from kerbside.targets import FolderTarget, MergedTable


def live_rollup(indicator: Indicator) -> MergedTable:
    """Return the rollup table that :func:`start_rollup` maintains."""

    def combine(df: DataFrame) -> DataFrame:
        received_aggs = [
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        ]
        return rollup(df, indicator, *received_aggs)

    return MergedTable(f"{indicator.rollup_table}_LIVE", combine)


def start_rollup(
    rows: DataFrame,
    target: FolderTarget,
    indicator: Indicator,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming rollup of indicator rows, tracking the earliest and latest ``received_at`` per group."""
    present_df = filter_present(rows, indicator).selectExpr(
        *indicator.rollup_keys,
        "patientid",
        "received_at AS first_received",
        "received_at AS last_received",
    )
    return start_foreach_batch_stream(
        present_df,
        target,
        f"{indicator.kind}-rollup",
        live_rollup(indicator).merge,
        interval,
    )
