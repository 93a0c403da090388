"""Item co-occurrence counts.

Each input group is a sorted array of distinct items. Identical arrays are pre-aggregated, so pairs are generated once
per combination rather than once per group. Long arrays are split into chunks and distributed across tasks, which
bounds the number of pairs a single row can produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 128


def count_cross_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Count the rows containing each pair of items from the arrays ``left_col`` and ``right_col`` as ``pair_count``."""
    chunks_df = df.selectExpr(_explode_chunks_sql(left_col), right_col).selectExpr(
        left_col, _explode_chunks_sql(right_col)
    )
    chunk_counts_df = chunks_df.groupBy(left_col, right_col).agg(
        F.count("*").alias("pair_count")
    )
    pairs_df = chunk_counts_df.withColumn(left_col, F.explode(left_col)).withColumn(
        right_col, F.explode(right_col)
    )
    return pairs_df.groupBy(left_col, right_col).agg(
        F.sum("pair_count").alias("pair_count")
    )


def count_cooccurrences(df: DataFrame, items_col: str) -> DataFrame:
    """Return ``pair_count`` for each co-occurring pair ``a < b``, with item frequencies ``a_count`` and ``b_count``."""
    pair_counts_df = count_cross_pairs(
        df.selectExpr(f"{items_col} AS a", f"{items_col} AS b"), "a", "b"
    )
    item_counts_df = (
        df.selectExpr(f"explode({items_col}) AS item").groupBy("item").count()
    )
    return (
        pair_counts_df.filter("a < b")
        .join(item_counts_df.toDF("a", "a_count"), "a")
        .join(item_counts_df.toDF("b", "b_count"), "b")
    )


def _explode_chunks_sql(items_col: str) -> str:
    chunk_starts_sql = f"sequence(1, greatest(size({items_col}), 1), {_CHUNK_SIZE})"
    return f"explode(transform({chunk_starts_sql}, at -> slice({items_col}, at, {_CHUNK_SIZE}))) AS {items_col}"
