"""Earliest-deadline-first (EDF) scheduling of single-slot blocks in pure Spark SQL, without iterating over slots.

Blocks are ranked by deadline. Blocks up to a given rank never wait for later-ranked ones, so they occupy the same slots
as a simple queue: a release adds one, a slot subtracts one, and a slot is idle if the running sum hits a new minimum.
Evaluating this for ten rank ranges at once gives the first digit of the rank assigned to each slot. Repeating it within
each range and its slots gives the next digit. The cost depends only on the number of blocks, not on their wait times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.ordered import with_running_totals
from kerbside.workspace import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Queue k holds the blocks whose digit is at most k. Blocks with digit 9 get the slots in which all queues are idle.
_QUEUES = range(9)


def schedule_earliest_deadline_first(
    blocks: DataFrame, keys: Sequence[str], min_span_slots: int
) -> DataFrame:
    """Assign each slot to the released block with the earliest deadline, returning ``keys`` and ``slot`` per block.

    ``blocks`` must have ``release``, ``deadline`` and unique ``keys``, which break ties. A rank range with more than
    ``min_span_slots`` slots is partitioned into time spans that are processed in parallel.
    """
    numbered = with_running_totals(
        blocks.withColumn("one", F.lit(1)), [], ["deadline", *keys], ["one"]
    )
    ranked = materialize(
        numbered.selectExpr(*keys, "release", "one_so_far - 1 AS rank"), "ranked-blocks"
    )
    releases = ranked.selectExpr("release AS at", "false AS is_slot", "rank")
    slots = _find_occupied_slots(releases).selectExpr(
        "at", "true AS is_slot", "0L AS rank"
    )
    events = _assign_time_spans(releases.unionByName(slots))
    for exponent in reversed(range(len(str(ranked.count())))):
        events = _add_next_rank_digit(
            events, 10**exponent, in_spans=10 ** (exponent + 1) > min_span_slots
        )
    return ranked.join(events.filter("is_slot"), "rank").select(
        *keys, F.col("at").alias("slot")
    )


def _assign_time_spans(events: DataFrame) -> DataFrame:
    """Range-partition events into numbered time spans with roughly equal row counts.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = events.repartitionByRange("at", "is_slot", "rank")
    return materialize(partitioned.withColumn("span", F.spark_partition_id()), "spans")


def _find_occupied_slots(releases: DataFrame) -> DataFrame:
    """Return the slots that have a pending block. These do not depend on the scheduling order, so FIFO is used."""
    span_window = f"OVER (PARTITION BY span ORDER BY at, rank {_CUMULATIVE_FRAME})"
    numbered = _assign_time_spans(releases).selectExpr(
        "*", f"count(*) {span_window} - 1 AS number"
    )
    span_offsets = (
        numbered.groupBy("span")
        .agg(F.expr("count(*) AS blocks"), F.expr("max(at - number) AS start"))
        .selectExpr(
            "*",
            f"coalesce(sum(blocks) OVER (ORDER BY span {_PRECEDING_FRAME}), 0) AS served",
        )
        .selectExpr(
            "span",
            f"served + max(start - served) OVER (ORDER BY span {_PRECEDING_FRAME}) AS free",
        )
    )
    with_offsets = numbered.join(F.broadcast(span_offsets), "span")
    return with_offsets.selectExpr(
        f"number + greatest(free, max(at - number) {span_window}) AS slot"
    ).toDF("at")


def _add_next_rank_digit(
    events: DataFrame, place_value: int, in_spans: bool
) -> DataFrame:
    """Add the digit at ``place_value`` to each slot's ``rank``. All higher digits must already be set."""
    partition_cols = "prefix, span" if in_spans else "prefix"
    window_spec = f"PARTITION BY {partition_cols} ORDER BY at, is_slot, rank"
    running_totals = (
        events.selectExpr(
            "*",
            f"rank div {10 * place_value} AS prefix",
            f"rank div {place_value} % 10 AS digit",
        )
        .selectExpr(
            "*", *(f"if(is_slot, -1, int(digit <= {k})) AS step{k}" for k in _QUEUES)
        )
        .selectExpr(
            "*",
            *(
                f"sum(step{k}) OVER ({window_spec} {_CUMULATIVE_FRAME}) AS sum{k}"
                for k in _QUEUES
            ),
        )
        .selectExpr(
            "*",
            *(
                f"min(sum{k}) OVER ({window_spec} {_PRECEDING_FRAME}) AS low{k}"
                for k in _QUEUES
            ),
        )
    )
    if in_spans:
        with_backlog = running_totals.join(
            _compute_queue_backlog(running_totals), ["prefix", "span"]
        )
    else:
        with_backlog = running_totals.selectExpr(
            "*", *(f"0 AS waiting{k}" for k in _QUEUES)
        )
    idle_count = " + ".join(
        f"bigint(sum{k} < least(low{k}, -waiting{k}))" for k in _QUEUES
    )
    refined = with_backlog.selectExpr(
        "at",
        "is_slot",
        f"rank + if(is_slot, {idle_count}, 0) * {place_value} AS rank",
        "span",
    )
    return materialize(refined, "ranked-slots") if in_spans else refined


def _compute_queue_backlog(running_totals: DataFrame) -> DataFrame:
    """Compute each queue's backlog at the start of each span, using one summary row per preceding span."""
    preceding_window = f"OVER (PARTITION BY prefix ORDER BY span {_PRECEDING_FRAME})"
    net_changes = [F.sum(f"step{k}").alias(f"change{k}") for k in _QUEUES]
    min_totals = [F.min(f"sum{k}").alias(f"low{k}") for k in _QUEUES]
    backlogs = [
        f"start{k} - least(min(start{k} + low{k}) {preceding_window}, 0) AS waiting{k}"
        for k in _QUEUES
    ]
    return (
        running_totals.groupBy("prefix", "span")
        .agg(*net_changes, *min_totals)
        .selectExpr(
            "*",
            *(
                f"coalesce(sum(change{k}) {preceding_window}, 0) AS start{k}"
                for k in _QUEUES
            ),
        )
        .selectExpr("prefix", "span", *backlogs)
    )
