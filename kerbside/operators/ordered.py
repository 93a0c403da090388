"""Skew-resistant window operations that never sort all rows of a key in one task.

A window partitioned only by key sends all of that key's rows to one task. These operators split the sort order into
consecutive *blocks*, such as days. Rows are sorted within each block, and the per-key window processes only one
summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.times import period_start
from kerbside.operators.joins import SALT_COLUMN, salt_hot_keys
from kerbside.workspace import materialize

SortOrder = Sequence[Column | str]

_RANGE_ID_COLUMN = "_range"


def get_top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in sort order, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    sum_cols: Sequence[str],
    block: str | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<column>_so_far`` and a per-key total ``<column>_overall`` for ``sum_cols``.

    ``block`` names a non-null column that is non-decreasing in ``order_by``; the result is partitioned by key and
    block. If it is omitted, rows are split into ranges of roughly equal size, regardless of the value distribution.
    """
    if block is None:
        return with_running_totals(
            _with_range_ids(df, [*keys, *order_by]),
            keys,
            order_by,
            sum_cols,
            _RANGE_ID_COLUMN,
        ).drop(_RANGE_ID_COLUMN)

    running_window = _so_far([*keys, block], [F.desc("_opening"), *order_by])
    running_totals = {
        f"{column}_so_far": F.sum(column).over(running_window) for column in sum_cols
    }
    overall_totals = {
        f"{column}_overall": F.first(f"{column}_overall").over(running_window)
        for column in sum_cols
    }
    return (
        df.unionByName(
            _compute_block_offsets(df, keys, block, sum_cols), allowMissingColumns=True
        )
        .withColumns(running_totals | overall_totals)
        .filter("_opening IS NULL")
        .drop("_opening")
    )


def _compute_block_offsets(
    df: DataFrame, keys: Sequence[str], block: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Return one offset row per key and block, with the sums of all preceding blocks and the per-key totals."""
    key_window = Window.partitionBy(*keys).orderBy(block)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums_df = df.groupBy(*keys, block).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
    return block_sums_df.select(
        *keys,
        block,
        F.lit(True).alias("_opening"),
        *(
            F.sum(column).over(full_window).alias(f"{column}_overall")
            for column in sum_cols
        ),
        *(F.sum(column).over(preceding_window).alias(column) for column in sum_cols),
    )


def with_next_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``successor``: the next row for the same key as a struct, or null. ``order_by`` must have no ties."""
    ranged_df = _with_range_ids(df, [key, *order_by])
    other_cols = [
        column for column in df.columns if column != key and column not in order_by
    ]
    row_struct = F.struct(*order_by, *other_cols)
    # Copy the first row of each range into the previous range so lead() works across range boundaries.
    first_rows_df = ranged_df.groupBy(key, _RANGE_ID_COLUMN).agg(
        F.min(row_struct).alias("first")
    )
    previous_range_id = F.lag(_RANGE_ID_COLUMN).over(
        Window.partitionBy(key).orderBy(_RANGE_ID_COLUMN)
    )
    boundary_df = first_rows_df.select(
        key,
        previous_range_id.alias(_RANGE_ID_COLUMN),
        "first.*",
        F.lit(True).alias("_guest"),
    )
    return (
        ranged_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(
            "successor",
            F.lead(row_struct).over(
                Window.partitionBy(key, _RANGE_ID_COLUMN).orderBy(*order_by)
            ),
        )
        .filter("_guest IS NULL")
        .drop(_RANGE_ID_COLUMN, "_guest")
    )


def forward_fill(
    df: DataFrame, key: str, time_col: str, value_col: str, max_age: int
) -> DataFrame:
    """Add ``carried``: where ``value_col`` is null, the key's latest value at most ``max_age`` seconds earlier.

    Values are deduplicated to the minimum per key and second, then replicated to the two blocks they can fill.
    Skewed blocks are salted, and each salt bucket receives all of the block's values.
    """
    block = period_start(time_col, max_age)
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    null_df = df.filter(f"{value_col} IS NULL").withColumn("_block", block)
    fill_values_df = (
        non_null_df.filter(f"{key} IS NOT NULL AND {time_col} IS NOT NULL")
        .groupBy(key, time_col)
        .agg(F.min(value_col).alias(value_col))
        .withColumn("_block", F.explode(F.array(block, block + max_age)))
    )
    null_df, fill_values_df = salt_hot_keys(null_df, fill_values_df, [key, "_block"])

    running_window = _so_far(
        [key, "_block", SALT_COLUMN], [time_col, F.isnull(value_col)]
    )
    last_value_time = F.max(F.when(F.isnotnull(value_col), F.col(time_col))).over(
        running_window
    )
    fill_value = F.when(
        F.col(time_col) - last_value_time <= max_age,
        F.last(value_col, ignorenulls=True).over(running_window),
    )
    return (
        null_df.unionByName(fill_values_df, allowMissingColumns=True)
        .withColumn("carried", fill_value)
        .filter(f"{value_col} IS NULL")
        .select(*df.columns, "carried")
        .unionByName(non_null_df, allowMissingColumns=True)
    )


def _with_range_ids(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ids for roughly equal range partitions, materialized because Spark resamples the boundaries on each run."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        ),
        "ranges",
    )


def _so_far(partition_cols: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
