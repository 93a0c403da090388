"""Approximate reports. Each scans its input once and shuffles only small sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import clean_duration
from kerbside.functions.tasks import primary_task
from kerbside.operators import sketches
from kerbside.operators.indicators import filter_present
from kerbside.sources.layouts import DIAGNOSIS
from kerbside.sources.tables import read_table
from kerbside.targets import Target, scratch_target

PERSON_SKETCHES_TABLE = "DIAGNOSIS_PERSON_SUMMARIES"

_DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# A value in 1% of rows is frequent. The threshold is below 1% by more than the approximation error.
_MIN_FREQUENT_SHARE = 0.0075


def approx_patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the wide patient table: populated count, approximate distinct count and quartiles."""
    patients = read_table(spark, data_dir, "patients")
    numeric_columns = [
        name for name, data_type in patients.dtypes if data_type in ("int", "double")
    ]
    return sketches.approximate_profile(patients, numeric_columns)


def approx_patients_per_indicator(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Estimate the number of distinct people with each diagnosis, per month received and cumulatively.

    One sketch per diagnosis and month is written to ``target``, and both estimates come from that table alone.
    """
    target = target or scratch_target(spark, "person-summaries")
    diagnoses = filter_present(
        read_table(spark, data_dir, DIAGNOSIS.feed), DIAGNOSIS
    ).selectExpr(
        f"{DIAGNOSIS.name_column} AS diagnosis",
        "trunc(date(received_at), 'month') AS month_start",
        "patientlinkid",
    )
    valid_diagnoses = diagnoses.filter(
        "diagnosis IS NOT NULL AND patientlinkid IS NOT NULL"
    )
    person_sketches = sketches.build_distinct_sketches(
        valid_diagnoses, ["diagnosis", "month_start"], "patientlinkid"
    )
    target.overwrite(PERSON_SKETCHES_TABLE, person_sketches)
    estimates = sketches.with_distinct_estimates(
        target.read(PERSON_SKETCHES_TABLE), ["diagnosis"], "month_start"
    )
    return estimates.withColumnsRenamed(
        {"estimate": "persons_estimate", "estimate_to_date": "persons_to_date_estimate"}
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 durations and the maximum duration for each primary task."""
    durations = read_table(spark, data_dir, "observations").select(
        primary_task("task").alias("primary_task"),
        clean_duration("duration_sec").alias("seconds"),
    )
    valid_durations = durations.filter(F.isnotnull("seconds"))
    quantiles = sketches.approximate_quantiles(
        valid_durations, ["primary_task"], "seconds", _DURATION_QUANTILES
    )
    return quantiles.withColumnRenamed("max_value", "max_sec")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent observers, locations and tasks in the observations, such as a shared login."""
    observations = read_table(spark, data_dir, "observations")
    return sketches.find_frequent_values(
        observations, ["observer", "location", "task"], _MIN_FREQUENT_SHARE
    )
