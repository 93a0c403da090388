"""Bucket intervals into time periods so that range joins can run as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import DAY, period_start


def with_periods(intervals: DataFrame, length: int | str, period_col: str) -> DataFrame:
    """Explode each interval into one row per period it overlaps, with the period's start time in ``period_col``.

    ``length`` is the period length in seconds, as a literal or a column name. Intervals must end after they start.
    """
    first_period = f"start_at - pmod(start_at, {length})"
    return intervals.selectExpr(
        "*",
        f"explode(sequence({first_period}, end_at - 1, bigint({length}))) AS {period_col}",
    )


def get_daily_endpoints(intervals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each interval's ``columns`` and ``_day``, with ``_opens`` and ``_closes`` in seconds since midnight.

    A multi-day interval produces one row per endpoint, with the other endpoint null, and no rows for days in between.
    """
    days = F.array_distinct(
        F.array(period_start("start_at", DAY), period_start("end_at", DAY))
    )
    return intervals.withColumn("_day", F.explode(days)).selectExpr(
        *columns,
        "_day",
        "if(start_at >= _day, start_at - _day, null) AS _opens",
        f"if(end_at < _day + {DAY}, end_at - _day, null) AS _closes",
    )


def repartition_by_day(df: DataFrame, key: str) -> DataFrame:
    """Repartition by key and ``_day``, so grouping, sorting and joining within a key's day need no further shuffle.

    The partition count is explicit because these rows compress so well that Spark would otherwise coalesce them into
    partitions too large to sort in memory.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "_day"
    )
