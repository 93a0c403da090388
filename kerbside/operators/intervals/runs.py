"""Group each key's overlapping, adjacent or closely spaced intervals into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.times import DAY, period_start
from kerbside.operators.intervals.periods import repartition_by_day


def label_runs(intervals: DataFrame, key: str) -> DataFrame:
    """Add ``run_start``, the earliest start in each group of transitively overlapping or adjacent intervals.

    Rows are sorted and labelled within their start day, and are not reshuffled when runs are merged across midnight.
    Even a long run therefore stays partitioned by day. ``intervals`` is read twice.
    """
    with_day = intervals.withColumn("_day", period_start("start_at", DAY)).dropna(
        subset=[key, "_day"]
    )
    day_window = Window.partitionBy(key, "_day").orderBy("start_at")
    daily_runs = _with_run_start(repartition_by_day(with_day, key), day_window).drop(
        "_reach"
    )
    return daily_runs.join(
        _find_overnight_runs(daily_runs, key).hint("shuffle_hash"),
        [key, "_day"],
        "left",
    ).select(
        *intervals.columns,
        F.expr("if(run_start <= _reach, _overnight_start, run_start) AS run_start"),
    )


def merge_sessions(
    intervals: DataFrame, key: str, gap: int, counts: Sequence[str]
) -> DataFrame:
    """Merge intervals at most ``gap`` seconds apart into sessions, summing the ``counts`` columns.

    Intervals that start in the same ``gap``-second period always merge, so they are pre-aggregated to one row per key
    and period before windowing. The resulting sessions can be merged incrementally with new intervals.
    """
    aggregates = [
        F.min("start_at").alias("start_at"),
        F.max("end_at").alias("end_at"),
        *(F.sum(column).alias(column) for column in counts),
    ]
    periods = intervals.groupBy(
        key, period_start("start_at", gap).alias("_period")
    ).agg(*aggregates)
    runs = _with_run_start(periods, Window.partitionBy(key).orderBy("start_at"), gap)
    return runs.groupBy(key, "run_start").agg(*aggregates).drop("run_start")


def _find_overnight_runs(daily_runs: DataFrame, key: str) -> DataFrame:
    """Return the start (``_overnight_start``) and end so far (``_reach``) of any run carried over into each ``_day``.

    Only a day's last run can extend into later days, where it merges with the runs that start before it ends. The
    per-key window therefore needs only one row per day.
    """
    last_runs = daily_runs.groupBy(key, "_day").agg(
        F.max("run_start").alias("start_at"), F.max("end_at").alias("end_at")
    )
    key_window = Window.partitionBy(key).orderBy("_day")
    return (
        _with_run_start(last_runs, key_window)
        .select(
            key,
            "_day",
            "_reach",
            F.lag("run_start").over(key_window).alias("_overnight_start"),
        )
        .filter("_reach >= _day")
    )


def _with_run_start(
    intervals: DataFrame, window_spec: WindowSpec, gap: int = 0
) -> DataFrame:
    """Add ``_reach``, the maximum preceding end, and ``run_start``. A start after ``_reach + gap`` begins a new run."""
    max_previous_end = F.max("end_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.expr(f"if(start_at <= _reach + {gap}, null, start_at)")
    run_start = F.max(new_run_start).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return intervals.withColumn("_reach", max_previous_end).withColumn(
        "run_start", run_start
    )
