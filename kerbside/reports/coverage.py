"""Reports on how well observations cover the shifts during which they were recorded.

Observations are matched to shifts by site and time only. A main site runs many concurrent shifts, so these reports
use running totals of the observations instead of joining every observation to every shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import as_timestamp
from kerbside.operators.intervals import coverage, range_aggregates
from kerbside.operators.observations import (
    IS_DELETED,
    IS_TOPIC,
    DEFAULT_TASK_TYPES,
    TaskTypes,
    read_observations,
    filter_valid_times,
)
from kerbside.operators.shifts import get_cleaned_forms, filter_valid_shifts
from kerbside.sources.layouts import STAFFING
from kerbside.sources.tables import read_table


def _read_shift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shift_reports")


def _filter_shifts_with_site(reports: DataFrame) -> DataFrame:
    return filter_valid_shifts(reports.filter("site IS NOT NULL"))


def _read_observations_with_site(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    observations = read_observations(spark, data_dir, types).filter(
        "location IS NOT NULL"
    )
    return filter_valid_times(observations).withColumnRenamed("location", "site")


def _compute_shift_coverage(reports: DataFrame, observations: DataFrame) -> DataFrame:
    shifts = reports.groupBy("shift_report_id", "site", "start_at", "end_at").agg(
        F.max("turned_away").alias("turned_away")
    )
    return coverage(shifts, observations.filter("end_at > start_at"), "site").select(
        "shift_report_id",
        "site",
        as_timestamp("start_at").alias("shift_start"),
        as_timestamp("end_at").alias("shift_end"),
        "turned_away",
        F.col("overlap_count").alias("observation_count"),
        F.col("covered_sec").alias("observed_sec"),
    )


def _flag_captured_shifts(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Flag each shift as ``captured`` if any observation overlaps it, including zero-duration memos."""
    padded_observations = observations.withColumn("end_at", F.expr("end_at + 1"))
    shifts = _compute_shift_coverage(
        _filter_shifts_with_site(reports), padded_observations
    )
    return shifts.withColumn("captured", F.expr("observation_count > 0")).drop(
        "observation_count", "observed_sec"
    )


def shift_observed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of overlapping observations and the seconds they cover for each shift.

    Time covered by several observations is counted once. Soft-deleted observations are included because they show
    that an observer was present. Forms with no site or inconsistent times are excluded.
    """
    return _compute_shift_coverage(
        _filter_shifts_with_site(_read_shift_reports(spark, data_dir)),
        _read_observations_with_site(spark, data_dir),
    )


def uncovered_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shifts with no overlapping observation (not even a zero-duration memo) and their turned-away counts."""
    shifts = _flag_captured_shifts(
        _read_shift_reports(spark, data_dir),
        _read_observations_with_site(spark, data_dir),
    )
    return shifts.filter("NOT captured").drop("captured")


def turned_away_by_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of people turned away in observed and unobserved shifts at each site.

    If the busiest shifts go unobserved, the observations cannot explain why people are turned away. Only the latest
    version of each form is used, and placeholder values are excluded.
    """
    forms = get_cleaned_forms(
        _read_shift_reports(spark, data_dir), "start_time", "end_time"
    )
    return (
        _flag_captured_shifts(forms, _read_observations_with_site(spark, data_dir))
        .groupBy("site", "captured")
        .agg(
            F.count("*").alias("shift_count"),
            F.expr("count_if(turned_away > 0) AS affected_shifts"),
            F.sum("turned_away").alias("total_turned_away"),
            F.avg("turned_away").alias("mean_turned_away"),
        )
    )


def conversation_depth_by_staffing(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Aggregate conversation durations by the staff and volunteer counts of the shift in which they start.

    A conversation is a distinct interval recorded by an observer, regardless of how many topics it is tagged with.
    If shifts overlap at a site, the conversation counts towards each of them.
    """
    shifts = (
        _filter_shifts_with_site(_read_shift_reports(spark, data_dir))
        .select("site", "start_at", "end_at", *STAFFING)
        .distinct()
    )
    conversations = (
        _read_observations_with_site(spark, data_dir, types)
        .filter(f"{IS_TOPIC} AND NOT {IS_DELETED} AND end_at >= start_at")
        .select("observer", "site", "start_at", "end_at")
        .distinct()
        .selectExpr("site", "start_at AS at", "end_at - start_at AS value")
    )
    return (
        range_aggregates(shifts, conversations, "site")
        .groupBy(*STAFFING)
        .agg(
            F.count("*").alias("shift_count"),
            F.sum("point_count").alias("conversation_count"),
            F.expr("sum(value_sum) / sum(point_count) AS mean_sec"),
            F.max("value_max").alias("max_sec"),
        )
    )
