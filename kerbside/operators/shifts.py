"""Reconstruct shift start and end times from shift reports.

A form has a submission timestamp and two times of day without dates. Start and end each resolve to the latest
occurrence of that time of day at or before submission. They are resolved independently, so a form submitted before
its shift ends gets an end time on the previous day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from kerbside.functions.numbers import clean_count
from kerbside.functions.times import (
    CLOCK_TIME,
    DAY,
    REPORT_TIME,
    as_date,
    as_timestamp,
    parse_date,
    parse_seconds,
)
from kerbside.operators.columns import compute_once
from kerbside.operators.joins import salted_join
from kerbside.operators.versions import get_latest_records
from kerbside.sources.layouts import SHIFT_NUMERIC_COLUMNS

SHIFT_TABLE = "SHIFT_MEASURES"

CONVERTED_TIMES = ("start_time_converted", "end_time_converted")

# Prefer the most recently received version; the other columns are only tie-breakers.
FORM_PRECEDENCE = (
    "received_at",
    "medical_consults",
    "turned_away",
    "site",
    "shift_report_date",
)


def get_latest_forms(reports: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each form with a non-null id, plus any ``aggregates`` over all of its versions."""
    return get_latest_records(
        reports.filter("shift_report_id IS NOT NULL"),
        ["shift_report_id"],
        FORM_PRECEDENCE,
        **aggregates,
    )


def get_cleaned_forms(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the deduplication columns of the latest forms, replacing placeholder counts with null."""
    selected_cols = dict.fromkeys(["shift_report_id", *FORM_PRECEDENCE, *columns])
    cleaned_counts = {
        name: clean_count(name)
        for name in selected_cols
        if name in SHIFT_NUMERIC_COLUMNS
    }
    return get_latest_forms(reports.select(*selected_cols)).withColumns(cleaned_counts)


def with_report_day(reports: DataFrame) -> DataFrame:
    """Add ``report_day``: the submission date, or null if it cannot be parsed."""
    return compute_once(
        reports, {"report_day": parse_date("shift_report_date", REPORT_TIME)}
    )


def with_shift_seconds(reports: DataFrame) -> DataFrame:
    """Add ``report_at``, ``start_at`` and ``end_at`` in seconds; each is null if any of its inputs cannot be parsed."""
    parsed_df = compute_once(
        reports,
        {
            "report_at": parse_seconds("shift_report_date", REPORT_TIME),
            "_start_clock": parse_seconds("start_time", CLOCK_TIME),
            "_end_clock": parse_seconds("end_time", CLOCK_TIME),
        },
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_start_clock, _end_clock)",
        f"report_at - pmod(report_at - _start_clock, {DAY}) AS start_at",
        f"report_at - pmod(report_at - _end_clock, {DAY}) AS end_at",
    )


def filter_valid_shifts(reports: DataFrame) -> DataFrame:
    """Apply :func:`with_shift_seconds` and keep reports whose reconstructed end is after their start."""
    return with_shift_seconds(reports).filter("end_at > start_at")


def with_converted_times(reports: DataFrame) -> DataFrame:
    """Add each report's submission date and start and end timestamps. Preserves the row count and needs no shuffle."""
    converted_exprs = {
        "shift_report_date_converted": as_date("report_at"),
        "start_time_converted": as_timestamp("start_at"),
        "end_time_converted": as_timestamp("end_at"),
    }
    return (
        with_shift_seconds(reports)
        .withColumns(converted_exprs)
        .drop("report_at", "start_at", "end_at")
    )


def shift_measures(reports: DataFrame) -> DataFrame:
    """Build the shift table by joining start and end times to the reports on report id.

    Reports with a null id are dropped. An id that occurs n times produces n * n rows, pairing each version of the form
    with the times of every version. The salted join weights ids by n * n to spread hot keys across tasks.
    """
    converted_df = with_converted_times(reports.filter("shift_report_id IS NOT NULL"))
    version_counts_df = (
        reports.filter("shift_report_id IS NOT NULL").groupBy("shift_report_id").count()
    )
    weights_df = version_counts_df.selectExpr(
        "shift_report_id", "pow(count, 2) AS weight"
    )
    times_df = converted_df.select("shift_report_id", *CONVERTED_TIMES)
    return salted_join(
        converted_df.drop(*CONVERTED_TIMES),
        times_df,
        ["shift_report_id"],
        work=weights_df,
    ).select(*converted_df.columns)
