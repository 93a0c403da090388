"""Range and overlap aggregations. Inputs are pre-aggregated to avoid joining individual rows pairwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import DAY, MINUTE, period_start
from kerbside.operators.intervals.periods import (
    get_daily_endpoints,
    repartition_by_day,
    with_periods,
)
from kerbside.operators.joins import salted_join
from kerbside.workspace import materialize

# Most shifts start and end on a quarter hour, so they align with the bucket boundaries.
_TIME_BUCKET_SECONDS = 15 * MINUTE

_STEPS_PER_SLICE = 4


def range_aggregates(windows: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Add ``point_count``, ``value_sum`` and ``value_max`` of the points (key, ``at``, ``value``) in each window.

    Windows must be distinct and are end-exclusive; those with no points are dropped. Each window uses pre-aggregated
    totals for fully covered time buckets, and per-second totals for at most two partial buckets. The join is on key
    and day, so a window is shuffled once per day rather than once per bucket.
    """
    per_second = (
        repartition_by_day(points.withColumn("_day", period_start("at", DAY)), key)
        .groupBy(key, "_day", "at")
        .agg(
            F.count("*").alias("_count"),
            F.sum("value").alias("_sum"),
            F.max("value").alias("_max"),
        )
    )
    buckets = per_second.groupBy(
        key, "_day", period_start("at", _TIME_BUCKET_SECONDS).alias("_cell")
    ).agg(
        F.expr(
            "struct(min(at) AS at, sum(_count) AS _count, sum(_sum) AS _sum, max(_max) AS _max) AS _whole"
        ),
        F.expr("collect_list(struct(at, _count, _sum, _max)) AS _seconds"),
    )
    totals = F.expr(
        f"if(start_at <= _cell AND _cell + {_TIME_BUCKET_SECONDS} <= end_at, array(_whole), _seconds)"
    )
    return (
        salted_join(with_periods(windows, DAY, "_day"), buckets, [key, "_day"])
        .filter(f"_cell < end_at AND start_at < _cell + {_TIME_BUCKET_SECONDS}")
        .select(*windows.columns, F.inline(totals))
        .filter("start_at <= at AND at < end_at")
        .groupBy(*windows.columns)
        .agg(
            F.sum("_count").alias("point_count"),
            F.sum("_sum").alias("value_sum"),
            F.max("_max").alias("value_max"),
        )
    )


def overlap_totals(intervals: DataFrame, key: str, side: str, label: str) -> DataFrame:
    """Aggregate overlaps between each key's left (``side`` true) and right (``side`` false) intervals by label pair.

    Returns ``left_label``, ``right_label``, ``match_count`` and ``overlap_sec``. Each label's intervals are first
    flattened into disjoint steps with an active interval count, so multiplying two counts gives the number of pairs.
    Steps are joined on time slices within a day, and days with more steps use narrower slices. The cost is
    independent of interval duration.
    """
    steps_per_day = F.count("*").over(Window.partitionBy(key, "_day"))
    steps = _build_occupancy_steps(intervals, key, side, label).withColumn(
        "_width", F.ceil(DAY * _STEPS_PER_SLICE / steps_per_day)
    )
    # Every step starts within its own day, so no overlap can begin in a slice after that day ends.
    clipped_columns = {
        "step": F.struct(label, "start_at", "end_at", "running", "opened"),
        "end_at": F.least("end_at", F.col("_day") + DAY),
    }
    sliced = with_periods(
        materialize(steps, "steps").withColumns(clipped_columns), "_width", "_slice"
    )

    join_keys = [key, "_day", "_slice"]
    left = sliced.filter(side).selectExpr(*join_keys, "step AS a")
    right = sliced.filter(f"NOT {side}").selectExpr(*join_keys, "step AS b")
    # Two steps can match in several slices. Deduplicate by keeping the slice where their overlap begins.
    overlaps = (
        left.join(right, join_keys)
        .withColumns(
            {
                "_from": F.greatest("a.start_at", "b.start_at"),
                "_until": F.least("a.end_at", "b.end_at"),
            }
        )
        .filter("_slice <= _from AND _from < _until")
    )
    # Two intervals can overlap in several steps. Count the pair only in the step where the later interval starts.
    active_pairs = "a.running * b.running"
    already_counted = f"{_already_running_expr('a')} * {_already_running_expr('b')}"
    return overlaps.groupBy(
        F.col(f"a.{label}").alias("left_label"),
        F.col(f"b.{label}").alias("right_label"),
    ).agg(
        F.expr(f"sum({active_pairs} - {already_counted}) AS match_count"),
        F.expr(f"sum({active_pairs} * (_until - _from)) AS overlap_sec"),
    )


def _already_running_expr(step: str) -> str:
    return f"({step}.running - if({step}.start_at = _from, {step}.opened, 0))"


def _build_occupancy_steps(
    intervals: DataFrame, key: str, side: str, label: str
) -> DataFrame:
    """Flatten each label's intervals into steps: time ranges over which the set of active intervals is constant.

    ``running`` counts the active intervals, and ``opened`` counts those that start with the step. Steps are also
    split at the start of a ``_day``, but only if one of the key's intervals starts or ends that day. Intervals are
    shuffled once, before being split into start and end events.
    """
    group_keys = [key, side, label]
    endpoints = get_daily_endpoints(intervals, group_keys)
    partitioned = repartition_by_day(
        endpoints.unionByName(
            _build_carryover_events(endpoints, key, group_keys),
            allowMissingColumns=True,
        ),
        key,
    )
    start_event = "_day + _opens, coalesce(_carried, 1), int(_carried IS NULL)"
    end_event = "_day + _closes, -coalesce(_carried, 1), 0"
    window_spec = Window.partitionBy(key, "_day", side, label).orderBy("start_at")
    cumulative = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partitioned.selectExpr(
            *group_keys,
            "_day",
            f"stack(2, {start_event}, {end_event}) AS (start_at, change, opened)",
        )
        .filter("start_at IS NOT NULL")
        .groupBy(*group_keys, "_day", "start_at")
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
        .withColumns(
            {
                "end_at": F.lead("start_at").over(window_spec),
                "running": F.sum("change").over(cumulative),
            }
        )
        .filter("running > 0")
        .drop("change")
    )


def _build_carryover_events(
    endpoints: DataFrame, key: str, group_keys: list[str]
) -> DataFrame:
    """Build events that close ``_carried`` intervals on the key's previous day and reopen them as the next begins.

    Only intervals that cross midnight are processed, along with one row per key and day.
    """
    key_window = Window.partitionBy(key).orderBy("_day")
    day_columns = {
        "_number": F.row_number().over(key_window),
        "_before": F.lag("_day").over(key_window),
    }
    days = endpoints.select(key, "_day").distinct().withColumns(day_columns)
    group_window = Window.partitionBy(*group_keys).orderBy("_day")
    carryover = (
        endpoints.filter("_opens IS NULL OR _closes IS NULL")
        .groupBy(*group_keys, "_day")
        .agg(F.expr("count(_opens) - count(_closes) AS change"))
        .join(days, [key, "_day"])
        .withColumns(
            {
                "_carried": F.sum("change").over(group_window),
                "_next": F.lead("_number").over(group_window),
            }
        )
        .filter("_carried > 0")
        .selectExpr(
            *group_keys, "_carried", "explode(sequence(_number + 1, _next)) AS _number"
        )
    )
    return carryover.join(
        days.withColumnRenamed("_day", "_begun"), [key, "_number"]
    ).selectExpr(
        *group_keys,
        "_carried",
        "stack(2, _before, null, _begun - _before, _begun, 0L, null) AS (_day, _opens, _closes)",
    )
