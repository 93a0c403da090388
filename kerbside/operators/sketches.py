"""Approximate statistics from bounded-size, mergeable sketches, for tables too large to shuffle every value.

Sketches are merged in two stages: first within salt buckets of input partitions, then across buckets. With only one
stage, a single task would have to read a sketch from every input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kerbside.functions.names import quoted
from kerbside.functions.numbers import finite
from kerbside.operators.columns import unpivot_columns
from kerbside.operators.profiling import QUARTILES
from kerbside.sources.tables import create_small_dataframe

_NUM_SALT_BUCKETS = 256


@dataclass(frozen=True)
class _MergeableAggregate:
    """A pair of aggregate functions: one builds partial aggregates from values, and the other merges them."""

    build: Callable[[Column | str], Column]
    merge: Callable[[Column | str], Column]


def _make_sketch_aggregate(
    build_func: str, merge_func: str, size: int
) -> _MergeableAggregate:
    return _MergeableAggregate(
        build=lambda values: F.call_function(build_func, values, F.lit(size)),
        merge=lambda sketches: F.call_function(merge_func, sketches, F.lit(size)),
    )


_COUNT_AGG = _MergeableAggregate(F.count, F.sum)
_MAX_AGG = _MergeableAggregate(F.max, F.max)

# Retaining the 2^14 smallest hashes gives distinct counts a standard error of 0.8%.
_THETA_SKETCH = _make_sketch_aggregate("theta_sketch_agg", "theta_union_agg", 14)

# Rank error is below 0.07% with 99% confidence.
_KLL_SKETCH = _make_sketch_aggregate(
    "kll_sketch_agg_double", "kll_merge_agg_double", 4096
)

# Count error is guaranteed to be below 0.1% of the total number of values.
_MAX_ITEMS_TRACKED = 4096
_TOP_K_SKETCH = _make_sketch_aggregate(
    "approx_top_k_accumulate", "approx_top_k_combine", _MAX_ITEMS_TRACKED
)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Estimate uninterpolated quantiles of a double column per key, with exact ``value_count`` and ``max_value``."""
    sketches_df = _aggregate_in_two_stages(
        df,
        keys,
        value_col,
        value_count=_COUNT_AGG,
        max_value=_MAX_AGG,
        ranks=_KLL_SKETCH,
    )
    return sketches_df.select(
        *keys, "value_count", *_extract_quantiles("ranks", probabilities), "max_value"
    )


def approximate_profile(df: DataFrame, quantile_cols: Sequence[str]) -> DataFrame:
    """Return exact ``non_null`` and a ``distinct_estimate`` per ``column_name``, plus quartiles for ``quantile_cols``.

    All columns are sketched in one aggregation, and only the aggregated results are unpivoted.
    """
    summary_exprs = [
        _build_column_summary(name, data_type, name in quantile_cols)
        for name, data_type in df.dtypes
    ]
    partials_df = (
        _group_by_salted_keys(df, [])
        .agg(F.array(*summary_exprs).alias("columns"))
        .select(F.inline("columns"))
    )
    estimates_df = _merge_partial_aggregates(
        partials_df,
        ["column_name"],
        non_null=_COUNT_AGG,
        hashes=_THETA_SKETCH,
        ranks=_KLL_SKETCH,
    ).select(
        "column_name",
        "non_null",
        F.theta_sketch_estimate("hashes").alias("distinct_estimate"),
        *_extract_quantiles("ranks", QUARTILES),
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return column_names_df.join(estimates_df, "column_name", "left").fillna(
        {"non_null": 0, "distinct_estimate": 0}
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each ``frequent_value`` whose ``count_estimate`` is at least ``min_share`` of its column's non-null count."""
    values_df = unpivot_columns(df, [], columns, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return (
        _aggregate_in_two_stages(
            values_df, ["column_name"], "value", total=_COUNT_AGG, tracked=_TOP_K_SKETCH
        )
        .selectExpr(
            "column_name",
            "total",
            f"inline(approx_top_k_estimate(tracked, {_MAX_ITEMS_TRACKED}))",
        )
        .filter(F.col("count") >= F.col("total") * min_share)
        .selectExpr("column_name", "item AS frequent_value", "count AS count_estimate")
    )


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``row_count`` of non-null values and a Theta sketch (``summary``, at most 128 KB) per key.

    The sketch retains the smallest hashes, so it is unaffected by row order or duplicates.
    """
    return _aggregate_in_two_stages(
        df, keys, value_col, row_count=_COUNT_AGG, summary=_THETA_SKETCH
    )


def with_distinct_estimates(
    sketches_df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Replace ``summary`` with distinct counts: the per-period ``estimate`` and the cumulative ``estimate_to_date``."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    estimate_exprs = {
        "estimate": F.theta_sketch_estimate("summary"),
        "estimate_to_date": F.theta_sketch_estimate(
            _THETA_SKETCH.merge("summary").over(running_window)
        ),
    }
    return sketches_df.withColumns(estimate_exprs).drop("summary")


def _group_by_salted_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        *keys, "_lane"
    )


def _aggregate_in_two_stages(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **aggregates: _MergeableAggregate,
) -> DataFrame:
    partials_df = _group_by_salted_keys(df, keys).agg(
        *(
            aggregate.build(value_col).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    return _merge_partial_aggregates(partials_df, keys, **aggregates)


def _merge_partial_aggregates(
    partials_df: DataFrame, keys: Sequence[str], **aggregates: _MergeableAggregate
) -> DataFrame:
    return partials_df.groupBy(*keys).agg(
        *(aggregate.merge(name).alias(name) for name, aggregate in aggregates.items())
    )


def _build_column_summary(name: str, data_type: str, include_quantiles: bool) -> Column:
    value = F.col(quoted(name))
    # Hash other types first: Theta sketches support only some types and ignore empty strings.
    sketch_input = (
        value
        if data_type in ("int", "bigint", "double")
        else F.when(value.isNotNull(), F.xxhash64(value))
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        _COUNT_AGG.build(value).alias("non_null"),
        _THETA_SKETCH.build(sketch_input).alias("hashes"),
        (
            _KLL_SKETCH.build(finite(name))
            if include_quantiles
            else F.expr("binary(null)")
        ).alias("ranks"),
    )


def _extract_quantiles(
    sketch_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    has_values = F.kll_sketch_get_n_double(sketch_col) > 0
    return [
        F.when(
            has_values, F.kll_sketch_get_quantile_double(sketch_col, F.lit(probability))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
