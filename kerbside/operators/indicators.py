"""Transformations for the diagnosis, medicine and immunisation extracts, which differ only in column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.sources.layouts import Indicator


def filter_present(rows: DataFrame, indicator: Indicator) -> DataFrame:
    """Keep rows where the indicator is present, meaning its value is neither 0 nor null."""
    return rows.filter(F.col(indicator.value_column) != 0)


def rollup(rows: DataFrame, indicator: Indicator, *more: Column) -> DataFrame:
    """Return the latest record id and any aggregates in ``more`` per person, present indicator and value.

    Rollups can be re-aggregated with the same result, so a stored rollup can be updated incrementally.
    """
    return (
        filter_present(rows, indicator)
        .groupBy(*indicator.rollup_keys)
        .agg(F.max("patientid").alias("patientid"), *more)
    )


def rollup_with_absent(rows: DataFrame, indicator: Indicator) -> DataFrame:
    """Return the :func:`rollup` groups plus one null-keyed group for absent indicators, each with a ``row_count``."""
    is_present = F.col(indicator.value_column) != 0
    keys = [F.when(is_present, F.col(key)).alias(key) for key in indicator.rollup_keys]
    return rows.groupBy(*keys).agg(
        F.max("patientid").alias("patientid"), F.count("*").alias("row_count")
    )


def standardize_indicator_columns(rows: DataFrame, indicator: Indicator) -> DataFrame:
    """Rename the extract's name and value columns to ``indicator_name`` and ``indicator_value``."""
    return rows.withColumnsRenamed(
        {
            indicator.name_column: "indicator_name",
            indicator.value_column: "indicator_value",
        }
    )


def get_present_indicators(
    rows: DataFrame, indicator: Indicator, id_col: str
) -> DataFrame:
    """Return the distinct non-null pairs of ``id_col`` and present indicator name, aliased to ``indicator.kind``."""
    indicator_name = F.col(indicator.name_column).alias(indicator.kind)
    return (
        filter_present(rows, indicator)
        .select(id_col, indicator_name)
        .dropna()
        .distinct()
    )


def collect_name_sets(rows: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Collect the distinct ``name_col`` values per ``id_col`` into a sorted array, keeping the column name.

    The array size is bounded by the number of indicator names, even for a hot key such as the walk-in id.
    """
    return rows.groupBy(id_col).agg(
        F.sort_array(F.collect_set(name_col)).alias(name_col)
    )
