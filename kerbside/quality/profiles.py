"""Column profiles for sanity-checking a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kerbside.functions.numbers import finite
from kerbside.operators.columns import unpivot_columns, union_all
from kerbside.operators.profiling import (
    profile_completeness,
    compute_numeric_summary,
    profile_tables,
)
from kerbside.sources.layouts import FEEDS, INDICATORS, SHIFT_NUMERIC_COLUMNS
from kerbside.sources.tables import read_table

_COUNT_COLUMNS = ("non_null", "null_count", "distinct_values")


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a DataFrame: null count, distinct count and most frequent value.

    Numeric columns also get the range, mean, dispersion and exact quartiles of their finite values.
    """
    counts_df = profile_tables({"rows": df}).select(
        "column_name", "column_position", *_COUNT_COLUMNS, "top_value", "top_count"
    )
    numeric_columns = [
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    ]
    if not numeric_columns:
        return counts_df
    return _with_statistics(
        counts_df, df.select(*(finite(name).alias(name) for name in numeric_columns))
    )


def _with_statistics(counts: DataFrame, numeric_df: DataFrame) -> DataFrame:
    unpivoted_df = unpivot_columns(
        numeric_df, [], numeric_df.columns, "column_name", "value"
    )
    return counts.join(
        compute_numeric_summary(unpivoted_df, ["column_name"], "value").drop(
            "value_count"
        ),
        "column_name",
        "left",
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and non-null counts of all six extracts."""
    profiles = {
        feed: profile_completeness(read_table(spark, data_dir, feed)) for feed in FEEDS
    }
    return union_all(
        profile_df.select(F.lit(feed).alias("table_name"), "*")
        for feed, profile_df in profiles.items()
    )


def profile_indicator_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the three indicator extracts: null and distinct counts, range and most frequent value."""
    tables = {
        indicator.feed: read_table(spark, data_dir, indicator.feed).drop("received_at")
        for indicator in INDICATORS
    }
    metric_columns = [
        *_COUNT_COLUMNS,
        "min_value",
        "max_value",
        "top_value",
        "top_count",
    ]
    return profile_tables(tables).select("table_name", "column_name", *metric_columns)


def profile_shift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shift extract: null and distinct counts per column, plus exact statistics for numeric columns."""
    reports_df = read_table(spark, data_dir, "shift_reports")
    counts_df = profile_tables({"shift_reports": reports_df}).select(
        "column_name", *_COUNT_COLUMNS
    )
    return _with_statistics(counts_df, reports_df.select(*SHIFT_NUMERIC_COLUMNS))
