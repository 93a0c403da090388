"""Join helpers that handle data skew.

Spark's adaptive skew handling does not apply when the other side of a join comes directly from an aggregation,
which is the usual case here, and never applies to windows. Hot keys are therefore detected and salted explicitly.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
BROADCAST_BYTES = 16 * 1024 * 1024

# Hash slots per shuffle partition. Counting by slot rather than by key bounds the number of counts by cluster size.
_SLOTS_PER_PARTITION = 8
_MIN_SLICE_ROWS = 10_000
_ROW_OVERHEAD_BYTES = 64


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    work: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides so that each row matches every lookup row for its key exactly once.

    Rows with hot keys are distributed across several salts, and their lookup rows are replicated for each salt. All
    other rows get salt 0. Detecting hot keys takes one scan of the key columns. If keys differ in cost, pass ``work``
    with the keys and a ``weight`` column to use instead of row counts.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(
        F.xxhash64(*keys), F.lit(num_partitions * _SLOTS_PER_PARTITION)
    ).alias("_slot")
    key_weights = rows.select(*keys, F.lit(1).alias("weight")) if work is None else work
    hot_slots = _find_hot_slots(key_weights, slot, num_partitions)
    if not hot_slots:
        return rows.withColumn(SALT_COLUMN, F.lit(0)), lookup.withColumn(
            SALT_COLUMN, F.lit(0)
        )
    if work is not None:
        # A small input can still be expensive to join. Spark plans by size and may skip the shuffle despite the salt.
        rows = rows.repartition(num_partitions)

    # Safe to broadcast: there are fewer than two hot slots per shuffle partition.
    hot_slots_df = spark.tvf.explode(
        F.from_json(F.lit(json.dumps(hot_slots)), "map<string, int>")
    )
    salt_counts = F.broadcast(
        hot_slots_df.selectExpr("bigint(key) AS _slot", "value AS _slices")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", slot)
            .join(salt_counts, "_slot", "left")
            .fillna({"_slices": 1})
        )

    # Row content and partition id are stable across task retries. The partition id spreads out exact duplicates.
    row_salt = F.expr("pmod(hash(*, spark_partition_id()), _slices)")
    all_salts = F.expr("explode(sequence(0, _slices - 1))")
    return (
        with_salt_count(rows)
        .withColumn(SALT_COLUMN, row_salt)
        .drop("_slot", "_slices"),
        with_salt_count(lookup)
        .withColumn(SALT_COLUMN, all_salts)
        .drop("_slot", "_slices"),
    )


def _find_hot_slots(
    key_weights: DataFrame, slot: Column, num_partitions: int
) -> dict[int, int]:
    """Return the salt count for each slot heavier than both half an average partition and ``_MIN_SLICE_ROWS``."""
    weights = dict(key_weights.groupBy(slot).agg(F.sum("weight")).collect())
    target_weight = max(sum(weights.values()) / (2 * num_partitions), _MIN_SLICE_ROWS)
    return {
        slot_id: math.ceil(weight / target_weight)
        for slot_id, weight in weights.items()
        if weight > target_weight
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    work: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting any hot keys in ``rows``. Join key types must match on both sides."""
    rows, lookup = salt_hot_keys(rows, lookup, keys, work)
    return rows.join(lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan a table to estimate whether it is small enough to broadcast."""
    size_bytes = lookup.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, and a salted join otherwise.

    Pass an earlier :func:`fits_broadcast` result as ``use_broadcast`` to skip the size check.
    """
    if use_broadcast is None:
        use_broadcast = fits_broadcast(lookup)
    return (
        rows.join(F.broadcast(lookup), list(keys), how)
        if use_broadcast
        else salted_join(rows, lookup, keys, how)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def with_totals(
    counts: DataFrame, value_col: str, totals: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add group sums of ``value_col`` to aggregated rows. ``totals`` maps each output column to its grouping keys.

    Unlike a window, this never moves an entire group into a single task to sum it.
    """
    result = counts
    for name, keys in totals.items():
        result = join_null_safe(
            result, counts.groupBy(*keys).agg(F.sum(value_col).alias(name)), keys
        )
    return result


def with_share(counts: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Add ``share``, each row's ``value_col`` as a fraction of the total for its ``keys`` group."""
    return with_totals(counts, value_col, {"_total": keys}).selectExpr(
        "* EXCEPT (_total)", f"{value_col} / _total AS share"
    )
