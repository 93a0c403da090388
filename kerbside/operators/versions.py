"""Deduplicate records that were sent multiple times, keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.names import quoted


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row per key that ranks highest by the SQL expressions in ``precedence``, with nulls lowest.

    The remaining columns break ties, so the result is independent of row order and deduplicating incrementally
    selects the same row. ``aggregates`` are computed over all rows of the key and replace columns of the same name.
    Map-side partial aggregation prevents keys with many versions from causing skew.
    """
    value_cols = [
        column
        for column in rows.columns
        if column not in keys and column not in aggregates
    ]
    sort_exprs = [
        quoted(expr) if expr in value_cols else f"{expr} AS _rank{i}"
        for i, expr in enumerate(precedence)
    ]
    struct_fields = sort_exprs + [
        quoted(column) for column in value_cols if column not in precedence
    ]
    latest_record = F.expr(f"max(struct({', '.join(struct_fields)})) AS _winner")
    aggregated_df = rows.groupBy(*keys).agg(
        latest_record,
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated_df.selectExpr(
        *keys, *(f"_winner.{quoted(column)}" for column in value_cols), *aggregates
    )
