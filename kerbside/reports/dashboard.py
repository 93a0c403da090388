"""Aggregates for the exploratory dashboard, stored as one long-format table that can be filtered by chart.

Unlike the profiles, which describe the raw rows, the charts use only the latest version of each record,
exclude soft-deleted records and placeholder values, and normalize labels to lowercase.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.names import normalize_label
from kerbside.functions.numbers import clean_count
from kerbside.functions.tasks import primary_task
from kerbside.functions.times import HOUR, MINUTE, as_timestamp, month_label
from kerbside.operators.columns import union_all
from kerbside.operators.families import FAMILY_TABLES, PATIENT_TABLE, get_metric_family
from kerbside.operators.indicators import filter_present
from kerbside.operators.observations import (
    IS_ACTIVITY,
    IS_TOPIC,
    DEFAULT_TASK_TYPES,
    TaskTypes,
    get_current_observations,
    read_observations,
    filter_valid_times,
)
from kerbside.operators.shifts import SHIFT_TABLE, get_latest_forms, filter_valid_shifts
from kerbside.operators.versions import get_latest_records
from kerbside.sources.layouts import (
    CHRONIC_DISEASE,
    INDICATORS,
    SERVICE_COUNTS,
    Indicator,
)
from kerbside.sources.tables import read_table
from kerbside.targets import Target, scratch_target

DASHBOARD = "DASHBOARD_EXTRACTS"

# An observation longer than a shift probably means the timer was left running, so it gets a separate label.
_SHIFT_HOURS = 8

_PATIENT_LABEL_COLUMNS = (
    "activestatus",
    "gender",
    "smokingstatus",
    "alcoholstatus",
    "pensioner",
)


@dataclass(frozen=True)
class Chart:
    """A chart definition with SQL expressions for the axis label, the series and the measured value."""

    name: str
    label: str
    series: str = "'all'"
    value: str = "1"


PATIENT_CHARTS = (
    Chart("records_by_quarter_and_status", "quarter", "activestatus"),
    Chart(
        "chronic_disease_by_age_and_gender",
        "age_group",
        "gender",
        f"int({CHRONIC_DISEASE} <> 0)",
    ),
    Chart(
        "chronic_disease_by_smoking_and_alcohol",
        "smokingstatus",
        "alcoholstatus",
        f"int({CHRONIC_DISEASE} <> 0)",
    ),
    Chart(
        "doctor_visits_by_age_and_pension",
        "age_group",
        "pensioner",
        "if(gpcount3mth >= 0, gpcount3mth, null)",
    ),
)
SHIFT_CHARTS = (
    Chart("turned_away_by_month_and_city", "month", "city", "turned_away"),
    Chart("turned_away_by_site", "site", "city", "turned_away"),
    Chart(
        "conversations_by_weekday_and_city",
        "dayname(started)",
        "city",
        "patient_conversations",
    ),
    Chart(
        "shift_hours_by_month_and_city",
        "month",
        "city",
        f"(end_at - start_at) / {HOUR}",
    ),
    Chart(
        "rating_by_staff_and_volunteers",
        "staff_count",
        "volunteer_count",
        "shift_rating",
    ),
    *(
        Chart("services_by_city", f"'{service}'", "city", service)
        for service in SERVICE_COUNTS
    ),
)
OBSERVATION_CHARTS = (
    Chart(
        "activity_minutes_by_role",
        "subject",
        "observed",
        f"if({IS_ACTIVITY}, minutes, null)",
    ),
    Chart(
        "topic_minutes_by_role", "subject", "observed", f"if({IS_TOPIC}, minutes, null)"
    ),
    Chart(
        "topic_minutes_by_hour",
        "lpad(hour(started), 2, '0')",
        "subject",
        f"if({IS_TOPIC}, minutes, null)",
    ),
)


def chart_points(df: DataFrame, charts: Sequence[Chart]) -> DataFrame:
    """Compute ``row_count``, ``total`` and ``mean`` per ``chart``, ``label`` and ``series`` in a single pass."""
    stack_args = ", ".join(
        f"'{c.name}', string({c.label}), string({c.series}), double({c.value})"
        for c in charts
    )
    return (
        df.selectExpr(
            f"stack({len(charts)}, {stack_args}) AS (chart, label, series, value)"
        )
        .filter("value IS NOT NULL")
        .fillna("unknown")
        .groupBy("chart", "label", "series")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("value").alias("total"),
            F.avg("value").alias("mean"),
        )
    )


def exploratory_dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    types: TaskTypes = DEFAULT_TASK_TYPES,
    loaded: Target | None = None,
) -> DataFrame:
    """Write and return the data points for all patient, indicator, shift and observation charts.

    If ``loaded`` is given, patients, indicators and shifts are read from its tables. Observations always come from
    the raw data because the loads do not retain the task type.
    """
    target = target or scratch_target(spark, "dashboard")
    points = (
        loaded_chart_points(loaded)
        if loaded
        else _build_raw_chart_points(spark, data_dir)
    )
    target.overwrite(
        DASHBOARD,
        points.unionByName(
            _build_observation_points(read_observations(spark, data_dir, types))
        ),
    )
    return target.read(DASHBOARD)


def loaded_chart_points(tables: Target) -> DataFrame:
    """Build the data points for the patient, indicator and shift charts from the loaded tables.

    The metric tables do not distinguish record versions, so the chronic disease flag is set if any version has it.
    """
    [flag_table] = [
        table
        for table, family in FAMILY_TABLES.items()
        if family == get_metric_family(CHRONIC_DISEASE)
    ]
    is_chronic = F.expr(f"max(int({CHRONIC_DISEASE} <> 0)) AS {CHRONIC_DISEASE}")
    flags = tables.read(flag_table).groupBy("patientid").agg(is_chronic)
    point_dfs = [
        _build_patient_points(
            _get_latest_patient_records(tables.read(PATIENT_TABLE)).join(
                flags, "patientid", "left"
            )
        ),
        *(
            _build_indicator_points(tables.read(indicator.rollup_table), indicator)
            for indicator in INDICATORS
        ),
        _build_shift_points(tables.read(SHIFT_TABLE)),
    ]
    return union_all(point_dfs)


def _build_raw_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    point_dfs = [
        _build_patient_points(
            _get_latest_patient_records(
                read_table(spark, data_dir, "patients"), CHRONIC_DISEASE
            )
        ),
        *(
            _build_indicator_points(
                read_table(spark, data_dir, indicator.feed), indicator
            )
            for indicator in INDICATORS
        ),
        _build_shift_points(read_table(spark, data_dir, "shift_reports")),
    ]
    return union_all(point_dfs)


def _with_plain_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({column: normalize_label(column) for column in columns})


def _get_latest_patient_records(patients: DataFrame, *flag_columns: str) -> DataFrame:
    records = patients.select(
        "patientid",
        "received_at",
        "quartername",
        "age",
        "gpcount3mth",
        *flag_columns,
        *_PATIENT_LABEL_COLUMNS,
    )
    return get_latest_records(
        records.filter("patientid IS NOT NULL"), ["patientid"], ["received_at"]
    )


def _build_patient_points(records: DataFrame) -> DataFrame:
    enriched_records = records.selectExpr(
        "*",
        "regexp_substr(quartername, '[0-9]{4}') || '-Q' || regexp_substr(quartername, '(?<=[Qq])[1-4]') AS quarter",
        "if(age BETWEEN 0 AND 120, concat(age DIV 10 * 10, '-', age DIV 10 * 10 + 9), null) AS age_group",
    )
    return chart_points(
        _with_plain_labels(enriched_records, _PATIENT_LABEL_COLUMNS), PATIENT_CHARTS
    )


def _build_indicator_points(df: DataFrame, indicator: Indicator) -> DataFrame:
    linked_records = filter_present(df, indicator).filter("patientlinkid IS NOT NULL")
    person_indicators = linked_records.select(
        "patientlinkid", normalize_label(indicator.name_column).alias("name")
    ).distinct()
    return chart_points(
        person_indicators, [Chart(f"people_by_{indicator.kind}", "name")]
    )


def _build_shift_points(reports: DataFrame) -> DataFrame:
    shifts = filter_valid_shifts(get_latest_forms(reports.drop("comments"))).withColumn(
        "started", as_timestamp("start_at")
    )
    cleaned_counts = {
        name: clean_count(name) for name in (*SERVICE_COUNTS, "shift_rating")
    }
    cleaned_shifts = shifts.withColumns(
        {**cleaned_counts, "month": month_label(F.col("started"))}
    )
    return chart_points(
        _with_plain_labels(cleaned_shifts, ["city", "site"]), SHIFT_CHARTS
    )


def _build_observation_points(observations: DataFrame) -> DataFrame:
    records = filter_valid_times(
        get_current_observations(observations, ["observed", "task_type"])
    )
    subject = F.coalesce(normalize_label(primary_task("task")), F.lit("unknown"))
    outlier_suffix = F.when(
        F.col("end_at") - F.col("start_at") > _SHIFT_HOURS * HOUR,
        f"(over {_SHIFT_HOURS} hours)",
    )
    enriched_records = records.filter("end_at >= start_at").select(
        "task_type",
        F.replace(normalize_label("observed"), F.lit(" ")).alias("observed"),
        F.concat_ws(" ", subject, outlier_suffix).alias("subject"),
        as_timestamp("start_at").alias("started"),
        F.expr(f"(end_at - start_at) / {MINUTE} AS minutes"),
    )
    return chart_points(enriched_records, OBSERVATION_CHARTS)
