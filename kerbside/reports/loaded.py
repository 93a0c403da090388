"""Reports on the loaded tables in a database or directory. They do not depend on extracts or raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.names import normalize_label
from kerbside.functions.times import HOUR, as_seconds, period_start
from kerbside.operators.columns import unpivot_columns, union_all
from kerbside.operators.families import PATIENT_TABLE
from kerbside.operators.indicators import filter_present
from kerbside.operators.intervals import with_periods
from kerbside.operators.joins import salted_join
from kerbside.operators.observations import IS_DELETED, MASTER_TABLE, TASK_TABLE
from kerbside.operators.shifts import SHIFT_TABLE
from kerbside.operators.versions import get_latest_records
from kerbside.sources.layouts import INDICATORS, PATIENT_CATEGORIES
from kerbside.targets import Target


def indicators_by_patient_group(tables: Target) -> DataFrame:
    """Compute the prevalence of each diagnosis, medicine and immunisation per patient group, such as smokers.

    Groups come from the normalized labels on each person's latest record; null forms its own group. A person has an
    indicator if any of their records does. People missing from the patient table are excluded.
    """
    order_columns = ["patientid", "received_at", *PATIENT_CATEGORIES]
    records = (
        tables.read(PATIENT_TABLE)
        .filter("patientlinkid IS NOT NULL")
        .select("patientlinkid", *order_columns)
    )
    people = get_latest_records(records, ["patientlinkid"], order_columns)
    findings = union_all(
        filter_present(tables.read(indicator.rollup_table), indicator)
        .select(
            "patientlinkid",
            F.lit(indicator.kind).alias("kind"),
            F.col(indicator.name_column).alias("name"),
        )
        .dropna()
        for indicator in INDICATORS
    )
    # The number of distinct names bounds these sets and the window partitions. A null sentinel is appended for
    # each person to count the group size.
    finding_sets = findings.groupBy("patientlinkid").agg(
        F.collect_set(F.struct("kind", "name")).alias("findings")
    )
    finding_counts = (
        people.join(finding_sets, "patientlinkid", "left")
        .withColumn("finding", F.explode_outer(F.expr("concat(findings, array(null))")))
        .groupBy(
            "finding.kind",
            "finding.name",
            *(normalize_label(name).alias(name) for name in PATIENT_CATEGORIES),
        )
        .count()
    )
    return (
        unpivot_columns(
            finding_counts,
            ["kind", "name", "count"],
            PATIENT_CATEGORIES,
            "attribute",
            "category",
        )
        .groupBy("attribute", "category", "kind", F.col("name").alias("indicator_name"))
        .agg(F.sum("count").alias("person_count"))
        .withColumn(
            "group_size",
            F.max("person_count").over(Window.partitionBy("attribute", "category")),
        )
        .filter("kind IS NOT NULL")
        .selectExpr("*", "person_count / group_size AS share")
    )


def shift_activity(tables: Target) -> DataFrame:
    """Return the count and total duration of the observations that start in each shift, by primary task.

    Records with any soft-deleted version are excluded. A record with multiple versions counts once per primary
    task, using the longest version that started in the shift.
    """
    shifts = (
        _with_seconds(tables.read(SHIFT_TABLE), "shift_report_id", "site")
        .filter("end_at > start_at")
        .distinct()
    )
    shift_hours = with_periods(shifts, HOUR, "hour").withColumnsRenamed(
        {"start_at": "opens_at", "end_at": "closes_at"}
    )
    versions = (
        _with_seconds(
            tables.read(MASTER_TABLE).withColumnRenamed("location", "site"),
            "id",
            "site",
        )
        .filter("end_at >= start_at")
        .withColumn("hour", period_start("start_at", HOUR))
    )
    matches = (
        salted_join(versions, shift_hours, ["site", "hour"])
        .filter("opens_at <= start_at AND start_at < closes_at")
        .groupBy("shift_report_id", "id")
        .agg(F.expr("max(end_at - start_at) AS seconds"))
    )
    tasks = (
        tables.read(TASK_TABLE)
        .groupBy("id")
        .agg(
            F.collect_set("primary_task").alias("tasks"),
            F.bool_or(F.expr(IS_DELETED)).alias("withdrawn"),
        )
        .filter("NOT withdrawn")
    )
    return (
        salted_join(
            matches, tasks, ["id"], work=versions.select("id", F.lit(1).alias("weight"))
        )
        .withColumn("primary_task", F.explode("tasks"))
        .groupBy("shift_report_id", "primary_task")
        .agg(F.count("*").alias("record_count"), F.sum("seconds").alias("total_sec"))
    )


def _with_seconds(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the converted times in seconds (``start_at``, ``end_at``), dropping rows with nulls."""
    time_columns = [
        as_seconds(f"{boundary}_time_converted").alias(f"{boundary}_at")
        for boundary in ("start", "end")
    ]
    return df.select(*columns, *time_columns).dropna()
