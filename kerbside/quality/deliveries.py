"""Delivery quality metrics: duplicate records and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.names import quoted
from kerbside.functions.times import OBSERVATION_TIME, REPORT_TIME, parse_date
from kerbside.operators.columns import compute_once, union_all
from kerbside.operators.profiling import compute_cumulative_counts
from kerbside.sources.layouts import FEEDS
from kerbside.sources.tables import read_table

# Event time column and format for each feed that has one.
_EVENT_TIME_BY_FEED = {
    "shift_reports": ("shift_report_date", REPORT_TIME),
    "observations": ("start_time", OBSERVATION_TIME),
}


def summarize_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicates in a raw table, comparing all columns except ``received_at``.

    Reports ``row_count`` and ``empty_rows`` and, for non-empty records, ``distinct_records``, ``repeated_records``
    (received more than once) and ``resent_records`` (received at different times).
    Records are grouped by a 128-bit hash to avoid shuffling their contents.
    """
    data_columns = [quoted(column) for column in df.columns if column != "received_at"]
    serialized_df = df.select(
        "received_at",
        F.to_json(F.struct(*data_columns), {"ignoreNullFields": "true"}).alias("text"),
    )
    hash_columns = [F.xxhash64(F.lit(seed), "text") for seed in (1, 2)]
    record_counts_df = serialized_df.groupBy(
        *hash_columns, F.expr("text = '{}' AS empty")
    ).agg(
        F.count("*").alias("copies"),
        F.expr("min(received_at) < max(received_at) AS resent"),
    )
    return record_counts_df.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies) FILTER (WHERE empty), 0) AS empty_rows",
        "count_if(NOT empty) AS distinct_records",
        "count_if(NOT empty AND copies > 1) AS repeated_records",
        "count_if(NOT empty AND resent) AS resent_records",
    )


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty rows and duplicate records in each extract. The loads do not remove either."""
    return union_all(
        summarize_duplicates(read_table(spark, data_dir, feed)).select(
            F.lit(feed).alias("table_name"), "*"
        )
        for feed in FEEDS
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shift forms and observations by arrival delay in days, showing how long daily metrics stay provisional."""
    delay_dfs = []
    for feed, (column, time_format) in _EVENT_TIME_BY_FEED.items():
        delay_days = F.datediff(
            F.col("received_at").cast("date"), parse_date(column, time_format)
        )
        df = compute_once(read_table(spark, data_dir, feed), {"delay_days": delay_days})
        delay_dfs.append(df.select(F.lit(feed).alias("table_name"), "delay_days"))
    return compute_cumulative_counts(
        union_all(delay_dfs), ["table_name"], "delay_days"
    ).selectExpr(
        "table_name",
        "delay_days",
        "row_count",
        "row_count_so_far / row_count_overall AS arrived_share",
    )
