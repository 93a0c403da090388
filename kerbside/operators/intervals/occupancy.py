"""Measure interval concurrency and coverage with a sweep-line algorithm.

Both operators scan each key's start and end events in time order. The difference between their cumulative counts is
the *level*: the number of intervals active from that timestamp on. Intervals are end-exclusive and must have a
positive duration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import DAY, period_start
from kerbside.operators.intervals.periods import (
    get_daily_endpoints,
    repartition_by_day,
    with_periods,
)
from kerbside.operators.ordered import with_running_totals

# Number of salt buckets, used to avoid join skew when many windows share a key and timestamp.
_NUM_SALTS = 128

# Sentinel salt for interval events. It sorts first, so a sample includes every event at the same timestamp.
_UNSALTED = -1


def concurrency(intervals: DataFrame, key: str) -> DataFrame:
    """Compute ``interval_count``, ``busy_sec``, ``parallel_sec`` (two or more active) and ``peak_parallel`` per key."""
    # Wrap the key in a struct to make the joins null-safe.
    keyed = intervals.select(F.struct(key).alias("_key"), "start_at", "end_at")
    return (
        _compute_occupancy_levels(keyed, "_key")
        .groupBy(F.col("_key")[key].alias(key))
        .agg(
            F.sum("opened").alias("interval_count"),
            F.sum(_signed_time(level=1)).alias("busy_sec"),
            F.sum(_signed_time(level=2)).alias("parallel_sec"),
            F.max("level").alias("peak_parallel"),
        )
    )


def coverage(windows: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Add each window's number of overlapping intervals (``overlap_count``) and seconds covered (``covered_sec``).

    The sweep's cumulative totals are sampled at the window's first and last second of each day. Both metrics are
    differences between samples, so the cost is linear in the size of both inputs. Windows must be distinct.
    """
    salted = windows.withColumn(
        "_salt", F.pmod(F.hash(*windows.columns), F.lit(_NUM_SALTS))
    )
    first_second = "greatest(start_at, _day)"
    last_second = f"least(end_at, _day + {DAY}) - 1"
    samples = with_periods(salted, DAY, "_day").selectExpr(
        "* EXCEPT (_day)",
        f"stack(2, {first_second}, true, {last_second}, false) AS (at, _is_first)",
    )
    return (
        samples.join(
            _sample_sweep_state(intervals, samples.select(key, "at", "_salt"), key),
            [key, "at", "_salt"],
        )
        .groupBy(*windows.columns)
        .agg(
            F.expr("max(opened_so_far) - min(closed_so_far) AS overlap_count"),
            F.expr(
                "sum(if(_is_first, -busy_before, busy_before + int(level > 0))) AS covered_sec"
            ),
        )
    )


def _compute_occupancy_levels(intervals: DataFrame, key: str) -> DataFrame:
    """Return the ``opened`` and ``closed`` counts and the resulting ``level`` for each key and event time ``at``.

    Intervals are shuffled once, before being split into events. The per-key window processes only one row per day,
    and only days that begin with active intervals are joined back.
    """
    endpoints = repartition_by_day(get_daily_endpoints(intervals, [key]), key)
    preceding_days = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        endpoints.groupBy(key, "_day")
        .agg(F.expr("count(_opens) - count(_closes) AS change"))
        .select(key, "_day", F.sum("change").over(preceding_days).alias("_carried"))
        .filter("_carried > 0")
    )
    cumulative = (
        Window.partitionBy(key, "_day")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        endpoints.selectExpr(
            key,
            "_day",
            "stack(2, _day + _opens, 1, 0, _day + _closes, 0, 1) AS (at, opened, closed)",
        )
        .filter("at IS NOT NULL")
        .groupBy(key, "_day", "at")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .join(carryover.hint("shuffle_hash"), [key, "_day"], "left")
        .withColumn(
            "level",
            F.zeroifnull("_carried")
            + F.sum(F.expr("opened - closed")).over(cumulative),
        )
    )


def _sample_sweep_state(
    intervals: DataFrame, sample_points: DataFrame, key: str
) -> DataFrame:
    """Return the sweep state at each timestamp in ``sample_points``.

    ``busy_before`` counts the preceding seconds with a level above 0. It includes a constant offset per day, which
    cancels out when two samples from the same day are subtracted.
    """
    events = _to_boundary_events(intervals, key).withColumn("_salt", F.lit(_UNSALTED))
    sample_events = sample_points.withColumns({"opened": F.lit(0), "closed": F.lit(0)})
    order_by = ["at", "_salt"]
    cumulative = (
        Window.partitionBy(key, "_day")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    busy_before = F.sum(_signed_time(level=1)).over(cumulative) + F.expr(
        "if(level > 0, at, 0)"
    )
    return (
        _sweep(events.unionByName(sample_events), key, order_by)
        .select(
            key,
            *order_by,
            "opened_so_far",
            "closed_so_far",
            "level",
            busy_before.alias("busy_before"),
        )
        .filter(F.col("_salt") != _UNSALTED)
    )


def _to_boundary_events(intervals: DataFrame, key: str) -> DataFrame:
    return intervals.selectExpr(
        key, "stack(2, start_at, 1, 0, end_at, 0, 1) AS (at, opened, closed)"
    )


def _sweep(events: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Sum ``opened`` and ``closed`` by key and ``order_by``, and add their running totals, ``_day`` and ``level``."""
    event_counts = (
        events.groupBy(key, *order_by)
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("_day", period_start("at", DAY))
    )
    totals = with_running_totals(
        event_counts, [key], order_by, ["opened", "closed"], block="_day"
    )
    return totals.withColumn("level", F.expr("opened_so_far - closed_so_far"))


def _signed_time(level: int) -> Column:
    """Return ``-at`` on reaching ``level`` and ``+at`` on dropping below it, which sum to the time at or above it."""
    was_reached = f"level - opened + closed >= {level}"
    is_reached = f"level >= {level}"
    return F.expr(f"at * (int({was_reached}) - int({is_reached}))")
