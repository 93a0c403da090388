"""Incremental loads: merge a delivery into an existing table instead of reloading the table in full.

Each delivery is deduplicated or aggregated and written as a separate part, and the parts are merged on read. All
merges here are idempotent and independent of delivery order.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.actions import cached, run_concurrently
from kerbside.operators.indicators import rollup
from kerbside.operators.observations import IS_DELETED, latest_versions
from kerbside.operators.shifts import get_latest_forms, with_converted_times
from kerbside.sources.layouts import INDICATORS, MEDICINE, Indicator
from kerbside.sources.tables import read_table
from kerbside.targets import FolderTarget, MergedTable, distinct_rows, scratch_target


def _get_latest_forms_with_audit_columns(forms: DataFrame) -> DataFrame:
    return get_latest_forms(
        forms, inserted_in=F.min("inserted_in"), updated_in=F.max("updated_in")
    )


OBSERVATION_VERSIONS = MergedTable("OBSERVATION_CURRENT", latest_versions)
OBSERVATIONS_WITHOUT_ID = MergedTable("OBSERVATION_WITHOUT_ID", distinct_rows)
CURRENT_SHIFTS = MergedTable("SHIFT_CURRENT", _get_latest_forms_with_audit_columns)
SHIFTS_WITHOUT_ID = MergedTable("SHIFT_WITHOUT_ID", distinct_rows)

MERGED_FEEDS = (
    "observations",
    "shift_reports",
    *(indicator.feed for indicator in INDICATORS),
)

# Cutoff date at which the replays below split a raw table into an initial load and an incremental delivery.
SECOND_DELIVERY_START_DATE = date(2024, 1, 1)


def _get_null_key_rows(rows: DataFrame, key: str, delivery: int) -> DataFrame:
    """Return a delivery's distinct null-key rows with their counts in ``copies``. A retry produces the same rows."""
    null_key_df = rows.filter(F.isnull(key)).withColumn("delivery", F.lit(delivery))
    return null_key_df.groupBy(*null_key_df.columns).agg(F.count("*").alias("copies"))


def merge_action(delivery: int) -> Column:
    """Label a row as inserted, updated or kept by the latest delivery, based on ``inserted_in`` and ``updated_in``."""
    action_sql = f"CASE {int(delivery)} WHEN inserted_in THEN 'inserted' WHEN updated_in THEN 'updated' ELSE 'kept' END"
    return F.expr(action_sql).alias("merge_action")


def _with_audit_columns(rows: DataFrame, delivery: int) -> DataFrame:
    return rows.withColumns(
        {"inserted_in": F.lit(delivery), "updated_in": F.lit(delivery)}
    )


def merge_observations(target: FolderTarget, rows: DataFrame, delivery: int) -> None:
    """Merge a numbered delivery of observation inserts, updates and deletes.

    Deletes are retained as tombstones so that a late-arriving older version cannot restore the record.
    """
    run_concurrently(
        target.spark,
        [
            lambda: OBSERVATION_VERSIONS.merge(target, rows),
            lambda: OBSERVATIONS_WITHOUT_ID.merge(
                target, _get_null_key_rows(rows, "id", delivery)
            ),
        ],
    )


def current_observations(target: FolderTarget) -> DataFrame:
    """Return the latest version of each merged observation, excluding deleted observations."""
    return OBSERVATION_VERSIONS.read(target).filter(f"NOT {IS_DELETED}")


def merge_shift_reports(target: FolderTarget, rows: DataFrame, delivery: int) -> None:
    """Upsert a numbered delivery of new and corrected shift forms, including their converted times."""
    forms_df = _with_audit_columns(
        with_converted_times(rows.filter("shift_report_id IS NOT NULL")), delivery
    )
    run_concurrently(
        target.spark,
        [
            lambda: CURRENT_SHIFTS.merge(target, forms_df),
            lambda: SHIFTS_WITHOUT_ID.merge(
                target, _get_null_key_rows(rows, "shift_report_id", delivery)
            ),
        ],
    )


def merged_rollup(indicator: Indicator) -> MergedTable:
    """Return the rollup table that :func:`merge_rollup` maintains."""

    def rollup_with_audit_columns(df: DataFrame) -> DataFrame:
        # A group's updated_in is the earliest delivery containing its latest record (highest patientid).
        updated_in = F.expr(
            "max_by(updated_in, struct(patientid, -updated_in)) AS updated_in"
        )
        return rollup(
            df, indicator, F.min("inserted_in").alias("inserted_in"), updated_in
        )

    return MergedTable(f"{indicator.rollup_table}_MERGED", rollup_with_audit_columns)


def merge_rollup(
    target: FolderTarget, indicator: Indicator, rows: DataFrame, delivery: int
) -> None:
    """Merge a numbered delivery of indicator rows into the stored rollup; earlier detail rows are not needed."""
    merged_rollup(indicator).merge(target, _with_audit_columns(rows, delivery))


def merge_delivery(
    target: FolderTarget, feed: str, rows: DataFrame, delivery: int
) -> None:
    """Merge a numbered delivery of any feed in ``MERGED_FEEDS``. The input is cached so it is read only once."""
    merge_functions = {
        "observations": partial(merge_observations, target),
        "shift_reports": partial(merge_shift_reports, target),
        **{
            indicator.feed: partial(merge_rollup, target, indicator)
            for indicator in INDICATORS
        },
    }
    with cached(rows):
        merge_functions[feed](rows, delivery)


def _is_received_since(start_date: date) -> Column:
    return F.expr(f"received_at >= timestamp_ntz'{start_date.isoformat()}'")


def upsert_observations(
    spark: SparkSession, data_dir: str, target: FolderTarget | None = None
) -> DataFrame:
    """Replay the observations as one delivery per ``received_at`` year and return the current records."""
    target = target or scratch_target(spark, "observation-merge")
    observations_df = read_table(spark, data_dir, "observations")
    received_year = F.expr("year(date(received_at))")
    years = sorted(
        year for (year,) in observations_df.select(received_year).distinct().collect()
    )
    for delivery in years or [0]:
        merge_observations(
            target, observations_df.filter(received_year == delivery), delivery
        )
    return current_observations(target).select(
        "id", "start_time", "end_time", "observer", "task", "received_at"
    )


def upsert_shift_reports(
    spark: SparkSession,
    data_dir: str,
    target: FolderTarget | None = None,
    since: date = SECOND_DELIVERY_START_DATE,
) -> DataFrame:
    """Load shift forms received before ``since``, upsert the rest, and return each form with its merge action."""
    target = target or scratch_target(spark, "shift-merge")
    reports_df = read_table(spark, data_dir, "shift_reports")
    merge_shift_reports(
        target, reports_df.filter(~_is_received_since(since)), delivery=1
    )
    merge_shift_reports(
        target, reports_df.filter(_is_received_since(since)), delivery=2
    )
    output_columns = (
        "shift_report_id",
        "shift_report_date",
        "site",
        "medical_consults",
        "turned_away",
        "received_at",
    )
    return CURRENT_SHIFTS.read(target).select(*output_columns, merge_action(delivery=2))


def merge_indicator_rollup(
    spark: SparkSession,
    data_dir: str,
    target: FolderTarget | None = None,
    since: date = SECOND_DELIVERY_START_DATE,
) -> DataFrame:
    """Roll up medicine rows received before ``since``, merge the rest, and return each group with its merge action."""
    target = target or scratch_target(spark, "rollup-merge")
    medicines_df = read_table(spark, data_dir, MEDICINE.feed)
    merge_rollup(
        target, MEDICINE, medicines_df.filter(~_is_received_since(since)), delivery=1
    )
    merge_rollup(
        target, MEDICINE, medicines_df.filter(_is_received_since(since)), delivery=2
    )
    rollup_df = merged_rollup(MEDICINE).read(target)
    return rollup_df.select(
        *MEDICINE.rollup_keys, "patientid", merge_action(delivery=2)
    )
