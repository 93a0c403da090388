"""Exact column profiles and distributions.

All columns of a table are profiled in one scan. Values are pre-aggregated into counts, so even a heavily skewed value
contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from kerbside.functions.names import quoted, text_literal
from kerbside.operators.columns import unpivot_columns, union_all
from kerbside.operators.joins import with_share, with_totals
from kerbside.operators.ordered import with_running_totals
from kerbside.sources.tables import create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return ``column_name``, 1-based ``column_position``, ``data_type``, ``row_count`` and ``non_null`` per column."""
    structs_sql = ", ".join(
        f"named_struct('column_name', {text_literal(name)}, 'column_position', {position},"
        f" 'data_type', {text_literal(data_type)}, 'row_count', count(*), 'non_null', count({quoted(name)}))"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({structs_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the tables, returning one row per ``table_name`` and ``column_name``.

    Includes ``column_position``, ``row_count``, ``non_null``, ``null_count``, ``distinct_values`` and, as strings,
    ``min_value``, ``max_value`` and ``top_value``. ``top_value`` is the mode (the smallest value on ties) and
    ``top_count`` is its frequency. Statistics that the caller does not select are not computed.
    """
    column_metadata: list[tuple[int, str, str, int]] = []
    unpivoted_dfs = []
    for table_name, df in tables.items():
        first_column_id = len(column_metadata)
        unpivoted_dfs.append(_unpivot_cells(df, first_column_id))
        column_metadata += [
            (first_column_id + i, table_name, name, i + 1)
            for i, name in enumerate(df.columns)
        ]
    counts_df = (
        union_all(unpivoted_dfs).groupBy("_column", "whole", "real", "text").count()
    )
    values_df = counts_df.selectExpr(
        "*", "coalesce(text, string(whole), string(real)) AS shown"
    )
    stats_df = values_df.groupBy("_column").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(
            "sum(if(whole IS NULL AND real IS NULL AND text IS NULL, count, 0)) AS null_count"
        ),
        F.expr("count(whole) + count(real) + count(text) AS distinct_values"),
        F.expr(
            "coalesce(min(text), string(min(whole)), string(min(real))) AS min_value"
        ),
        F.expr(
            "coalesce(max(text), string(max(whole)), string(max(real))) AS max_value"
        ),
        F.expr(
            "min_by(shown, struct(-count, whole, real, text)) FILTER (WHERE shown IS NOT NULL) AS top_value"
        ),
        F.expr("max(count) FILTER (WHERE shown IS NOT NULL) AS top_count"),
    )
    metadata_df = create_small_dataframe(
        counts_df.sparkSession,
        column_metadata,
        "_column int, table_name string, column_name string, column_position int",
    )
    return (
        metadata_df.join(stats_df, "_column", "left")
        .fillna(0)
        .selectExpr("* EXCEPT (_column)", "row_count - null_count AS non_null")
    )


def _unpivot_cells(df: DataFrame, first_column_id: int) -> DataFrame:
    """Unpivot to one row per cell, with its column id and its value in the matching bigint, double or string column."""
    stack_args_sql = ", ".join(
        f"{first_column_id + i}, {_typed_slots_sql(field)}"
        for i, field in enumerate(df.schema)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args_sql}) AS (_column, whole, real, text)"
    )


def _typed_slots_sql(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        target_type = "bigint"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        target_type = "double"
    else:
        target_type = "string"
    values_by_type = {
        "bigint": "null",
        "double": "null",
        "string": "null",
        target_type: quoted(field.name),
    }
    return ", ".join(
        f"{sql_type}({value})" for sql_type, value in values_by_type.items()
    )


def count_values(
    df: DataFrame, columns: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Return the ``row_count`` of each value in each column, including null."""
    return (
        unpivot_columns(df, [], columns, name_col, value_col)
        .groupBy(name_col, value_col)
        .agg(F.count("*").alias("row_count"))
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``row_count``, ``row_count_so_far`` and ``row_count_overall`` per key and distinct non-null value."""
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("row_count"))
    )
    return with_running_totals(counts_df, keys, [value_col], ["row_count"])


def compute_numeric_summary(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``value_count``, ``min_value``, ``max_value``, ``mean``, sample ``std_dev`` and exact quartiles per key.

    Quartiles use cumulative counts because Spark's ``percentile`` would hold a key's values in one task's memory.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    cumulative_df = with_running_totals(
        counts_df.withColumn("mass", F.expr(f"n * double({value_col})")),
        keys,
        [value_col],
        ["n", "mass"],
    )
    sum_of_squares_sql = f"sum(n * pow({value_col} - mass_overall / n_overall, 2))"
    return cumulative_df.groupBy(*keys).agg(
        F.sum("n").alias("value_count"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.expr("sum(mass) / sum(n) AS mean"),
        F.expr(
            f"sqrt(try_divide(if(count(*) = 1, 0, {sum_of_squares_sql}), sum(n) - 1)) AS std_dev"
        ),
        *(
            F.expr(_quantile_sql(value_col, probability)).alias(name)
            for name, probability in QUARTILES.items()
        ),
    )


def _quantile_sql(value_col: str, probability: float) -> str:
    """Build SQL that linearly interpolates the quantile at 0-based position ``probability * (n - 1)``."""
    position_sql = f"{probability}D * (n_overall - 1)"
    lower_sql, upper_sql = (
        f"min(if(n_so_far > {round_func}({position_sql}), double({value_col}), null))"
        for round_func in ("floor", "ceil")
    )
    return f"{lower_sql} + ({upper_sql} - {lower_sql}) * (max({position_sql}) % 1)"


def compute_histograms(df: DataFrame, bin_widths: Mapping[str, int]) -> DataFrame:
    """Compute ``bin_start``, ``bin_end``, ``row_count`` and ``share`` for each non-empty bin of each ``attribute``."""
    bin_exprs = []
    for column, width in bin_widths.items():
        bin_start_sql = f"bigint({quoted(column)}) - pmod({quoted(column)}, {width})"
        bin_exprs.append(
            f"struct({bin_start_sql} AS bin_start, {bin_start_sql} + {width} AS bin_end) AS {quoted(column)}"
        )
    binned_df = unpivot_columns(
        df.selectExpr(*bin_exprs), [], list(bin_widths), "attribute", "bin"
    ).select("attribute", "bin.*")
    counts_df = (
        binned_df.dropna()
        .groupBy("attribute", "bin_start", "bin_end")
        .agg(F.count("*").alias("row_count"))
    )
    return with_share(counts_df, "row_count", ["attribute"])


def compute_crosstabs(
    df: DataFrame, anchor_col: str, indicator_cols: Sequence[str]
) -> DataFrame:
    """Cross-tabulate ``anchor_col`` against each of ``indicator_cols``, treating null as a value.

    Returns ``indicator``, ``anchor_value``, ``indicator_value``, ``row_count``, its ``share`` of the rows with that
    anchor value, and the ``expected_count`` if the two columns were independent.
    """
    anchored_df = df.withColumn("anchor_value", F.col(anchor_col))
    pairs_df = unpivot_columns(
        anchored_df, ["anchor_value"], indicator_cols, "indicator", "indicator_value"
    )
    counts_df = pairs_df.groupBy("indicator", "anchor_value", "indicator_value").agg(
        F.count("*").alias("row_count")
    )
    margin_keys = {
        "_same_anchor": ["indicator", "anchor_value"],
        "_same_value": ["indicator", "indicator_value"],
        "_all": ["indicator"],
    }
    return with_totals(counts_df, "row_count", margin_keys).selectExpr(
        *counts_df.columns,
        "row_count / _same_anchor AS share",
        "double(_same_anchor) * _same_value / _all AS expected_count",
    )
