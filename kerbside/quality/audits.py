"""Data quality audits that detect invalid rows, quarantine them in ``target`` and report on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import parse_duration_seconds, clean_duration
from kerbside.functions.times import (
    CLOCK_TIME,
    DAY,
    HOUR,
    OBSERVATION_TIME,
    REPORT_TIME,
    TimePattern,
    as_timestamp,
    parse_seconds,
)
from kerbside.operators.columns import compute_once, union_all
from kerbside.operators.indicators import standardize_indicator_columns
from kerbside.operators.joins import lookup_join, salted_join
from kerbside.operators.observations import with_start_and_end_seconds
from kerbside.sources.layouts import INDICATORS
from kerbside.sources.tables import read_table, create_small_dataframe
from kerbside.targets import FolderTarget, Target, scratch_target
from kerbside.workspace import materialize

REJECTED_TIMES = "REJECTED_TIME_CELLS"
AUDITED_OBSERVATIONS = "OBSERVATION_AUDITED"
INDICATOR_QUARANTINE = "INDICATOR_QUARANTINE"

# Devices measure durations independently of the start and end times they record, and may be off by this much.
TOLERANCE_SEC = 2

_OBSERVATION_TIME_FORMATS = {
    "start_time": OBSERVATION_TIME,
    "end_time": OBSERVATION_TIME,
}
_SHIFT_TIME_FORMATS = {
    "shift_report_date": REPORT_TIME,
    "start_time": CLOCK_TIME,
    "end_time": CLOCK_TIME,
}

# Maps each check to its SQL failure condition. A condition that evaluates to null does not flag the row.
_OBSERVATION_QUALITY_CHECKS = {
    "no_id": "id IS NULL",
    "bad_time": "start_at IS NULL OR end_at IS NULL",
    "end_before_start": "end_at < start_at",
    "wrong_hour": f"hour_of_day <> pmod(start_at, {DAY}) DIV {HOUR}",
    "bad_duration": "_measured IS NULL",
    "duration_mismatch": f"abs(_measured - (end_at - start_at)) > {TOLERANCE_SEC}",
    "bad_clock": "_clocked IS NULL",
    "clock_mismatch": f"abs(_clocked - _measured) > {TOLERANCE_SEC}",
}

_RECORD_KEYS = ("patientid", "patientlinkid")


def unpivot_time_columns(
    df: DataFrame, id_column: str, time_formats: Mapping[str, TimePattern]
) -> DataFrame:
    """Unpivot time columns into rows of ``record_id``, ``column_name``, raw ``text`` and parsed ``seconds``."""
    cell_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("text"),
            parse_seconds(name, time_format).alias("seconds"),
        )
        for name, time_format in time_formats.items()
    ]
    return df.select(
        F.col(id_column).alias("record_id"), F.inline(F.array(*cell_structs))
    )


def time_parse_audit(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Count and quarantine unparseable time strings that the loads would silently convert to null.

    Rejected cells are deduplicated, with the occurrence count stored in ``rejected_cells``.
    """
    target = target or scratch_target(spark, "time-audit")
    audit_specs = {
        "observations": ("id", _OBSERVATION_TIME_FORMATS),
        "shift_reports": ("shift_report_id", _SHIFT_TIME_FORMATS),
    }
    group_keys = ["table_name", "column_name"]
    cells_df = union_all(
        unpivot_time_columns(read_table(spark, data_dir, table), *spec).withColumn(
            "table_name", F.lit(table)
        )
        for table, spec in audit_specs.items()
    )
    # Parse times only once: rejected values keep their own groups, and everything else aggregates to a few rows.
    rejected_cell = F.expr(
        "if(text IS NOT NULL AND seconds IS NULL, struct(record_id, text), null) AS rejected"
    )
    counts_df = cells_df.groupBy(*group_keys, rejected_cell).agg(
        F.expr("count(*) - count(text) AS null_cells"),
        F.count("seconds").alias("parsed_cells"),
        F.expr("count(text) - count(seconds) AS rejected_cells"),
        F.min("seconds").alias("earliest"),
        F.max("seconds").alias("latest"),
    )
    counts_df = materialize(counts_df, "time-tallies")
    target.overwrite(
        REJECTED_TIMES,
        counts_df.filter("rejected_cells > 0").select(
            *group_keys, "rejected.*", "rejected_cells"
        ),
    )
    totals_df = counts_df.groupBy(*group_keys).agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("null_cells", "parsed_cells", "rejected_cells")
        ),
        as_timestamp(F.min("earliest")).alias("earliest"),
        as_timestamp(F.max("latest")).alias("latest"),
    )
    columns = [
        (table, column)
        for table, (_, time_formats) in audit_specs.items()
        for column in time_formats
    ]
    return (
        create_small_dataframe(spark, columns, "table_name string, column_name string")
        .join(totals_df, group_keys, "left")
        .fillna(0)
    )


def with_problems(observations_df: DataFrame) -> DataFrame:
    """Add ``problems``: a comma-separated list of the checks a row fails, or an empty string if it passes them all."""
    duration_columns = {
        "_measured": clean_duration("duration_sec"),
        "_clocked": parse_duration_seconds("duration_hhmmss"),
    }
    checks_sql = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in _OBSERVATION_QUALITY_CHECKS.items()
    )
    parsed_df = compute_once(
        with_start_and_end_seconds(observations_df), duration_columns
    )
    return parsed_df.select(
        *observations_df.columns, F.expr(f"concat_ws(',', {checks_sql}) AS problems")
    )


def observation_quality_audit(
    spark: SparkSession, data_dir: str, target: FolderTarget | None = None
) -> DataFrame:
    """Split the observations into quarantined and clean rows, and return one row per failed check.

    Both sets are partitions of a single write, so times are parsed once and the two always come from the same run.
    """
    target = target or scratch_target(spark, "observation-audit")
    quality_status = F.expr("if(problems = '', 'clean', 'quarantine')")
    audited_df = with_problems(read_table(spark, data_dir, "observations")).withColumn(
        "standing", quality_status
    )
    target.overwrite(AUDITED_OBSERVATIONS, audited_df, partition_by=["standing"])
    return read_quarantined_observations(target).selectExpr(
        "id", "received_at", "explode(split(problems, ',')) AS problem"
    )


def read_quarantined_observations(target: FolderTarget) -> DataFrame:
    """Read the observations quarantined by the latest audit, with their ``problems``."""
    return (
        target.read(AUDITED_OBSERVATIONS)
        .filter("standing = 'quarantine'")
        .drop("standing")
    )


def read_clean_observations(target: FolderTarget) -> DataFrame:
    """Read the observations that passed the latest audit."""
    return (
        target.read(AUDITED_OBSERVATIONS)
        .filter("standing = 'clean'")
        .drop("standing", "problems")
    )


def broken_links(df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Return the distinct (record id, person id) pairs with no match in ``patients_df``, each with its ``finding``."""
    patient_keys_df = (
        patients_df.select(*_RECORD_KEYS).filter("patientid IS NOT NULL").distinct()
    )
    unmatched_df = (
        df.select(*_RECORD_KEYS)
        .dropna()
        .distinct()
        .join(patient_keys_df, list(_RECORD_KEYS), "left_anti")
    )
    patient_ids_df = patients_df.selectExpr(
        "patientid", "'wrong_person' AS finding"
    ).distinct()
    findings_df = salted_join(
        materialize(unmatched_df, "unmatched"), patient_ids_df, ["patientid"], "left"
    )
    return findings_df.fillna({"finding": "unknown_record"})


def indicator_integrity_check(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Check referential integrity: each indicator row must reference an existing patient record and its person.

    The findings are ``missing_id``, ``unknown_record``, ``wrong_person`` and ``ok``. Rows that are not ``ok`` are
    quarantined.
    """
    target = target or scratch_target(spark, "indicator-audit")
    indicators_df = union_all(
        standardize_indicator_columns(
            read_table(spark, data_dir, indicator.feed), indicator
        ).select(F.lit(indicator.feed).alias("table_name"), "*")
        for indicator in INDICATORS
    )
    broken_links_df = materialize(
        broken_links(indicators_df, read_table(spark, data_dir, "patients")),
        "broken-links",
    )
    audited_df = lookup_join(
        indicators_df, broken_links_df, _RECORD_KEYS, "left"
    ).selectExpr(
        *indicators_df.columns,
        "if(patientid IS NULL OR patientlinkid IS NULL, 'missing_id', coalesce(finding, 'ok')) AS finding",
    )
    target.overwrite(INDICATOR_QUARANTINE, audited_df.filter("finding <> 'ok'"))
    return audited_df.groupBy("table_name", "finding").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("patientid").alias("record_count"),
    )
