"""Reports on the wide patient extract, which holds one record per person and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.names import normalize_label
from kerbside.functions.numbers import finite
from kerbside.functions.times import is_quarter, quarter_number
from kerbside.operators import profiling
from kerbside.operators.columns import unpivot_columns
from kerbside.operators.components import find_connected_components
from kerbside.operators.correlation import association_matrix, pearson_matrix
from kerbside.operators.families import (
    get_family_columns,
    unpivot_metrics,
    select_family,
)
from kerbside.operators.joins import with_share
from kerbside.operators.ordered import get_top_n_rows
from kerbside.operators.versions import get_latest_records
from kerbside.sources.layouts import (
    CHRONIC_DISEASE,
    COMPARED_DIAGNOSIS_COLUMNS,
    PATIENT_CATEGORIES,
    PATIENT_COUNTS,
    PATIENT_MEASUREMENTS,
)
from kerbside.sources.tables import read_table, create_small_dataframe

NUMERIC_ATTRIBUTES = ("age", *PATIENT_COUNTS, *PATIENT_MEASUREMENTS)

BIN_WIDTHS = {
    **dict.fromkeys(PATIENT_COUNTS, 1),
    "smoking1yrconsumption": 1000,
    "smoking1dconsumption": 5,
    "alcoholconsumption": 5,
}

# Later quarters have higher record ids; the other columns only act as tie-breakers in the ordering.
_SNAPSHOT_COLUMNS = (
    "patientid",
    "received_at",
    "quartername",
    "activestatus",
    "gender",
    "age",
    CHRONIC_DISEASE,
)


def family_split_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patient record with its keys and all columns outside the five metric families."""
    return select_family(read_table(spark, data_dir, "patients"), None)


def family_split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the non-null values of the five metric families to long format, so new metrics need no schema change."""
    return unpivot_metrics(read_table(spark, data_dir, "patients"))


def patient_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, spread and exact quartiles of age, consumption, visits and measurements per quarter.

    Implausible values such as an age of 999 are kept so they remain visible. Only NaN and infinite values are excluded.
    """
    numeric_df = read_table(spark, data_dir, "patients").select(
        "quartername", *(finite(name).alias(name) for name in NUMERIC_ATTRIBUTES)
    )
    long_df = unpivot_columns(
        numeric_df, ["quartername"], NUMERIC_ATTRIBUTES, "attribute", "value"
    )
    return profiling.compute_numeric_summary(
        long_df, ["quartername", "attribute"], "value"
    )


def patient_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and share per category. Values are not normalised, so misspellings remain visible."""
    patients = read_table(spark, data_dir, "patients")
    counts = profiling.count_values(
        patients, PATIENT_CATEGORIES, "attribute", "category"
    )
    return with_share(counts, "row_count", ["attribute"])


def patient_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed-width histograms of consumption, allergy and visit counts."""
    return profiling.compute_histograms(
        read_table(spark, data_dir, "patients"), BIN_WIDTHS
    )


def top_diagnosis_indicators(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` diagnosis indicators by number of positive records, with distinct person counts."""
    patients = read_table(spark, data_dir, "patients")
    indicators = get_family_columns(patients.columns, "diag")
    flags = unpivot_columns(
        patients, ["patientlinkid"], indicators, "indicator", "flag"
    ).filter("flag IS NOT NULL")
    totals = flags.groupBy("indicator").agg(
        F.expr("count_if(flag <> 0) AS positive_rows"),
        F.expr("count(DISTINCT if(flag <> 0, patientlinkid, null)) AS person_count"),
        F.expr("count_if(flag <> 0) / count(*) AS share"),
    )
    indicators_df = create_small_dataframe(
        spark, [(indicator,) for indicator in indicators], "indicator string"
    )
    all_totals = indicators_df.join(totals, "indicator", "left").fillna(
        {"positive_rows": 0, "person_count": 0}
    )
    return get_top_n_rows(
        all_totals, [F.desc("positive_rows"), "indicator"], top_n, "place"
    )


def chronic_disease_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contingency tables of chronic disease against mental health, depression, anxiety and drug abuse.

    ``expected_count`` is the expected cell count under independence. Null is treated as a separate category.
    """
    crosstabs = profiling.compute_crosstabs(
        read_table(spark, data_dir, "patients"),
        CHRONIC_DISEASE,
        COMPARED_DIAGNOSIS_COLUMNS,
    )
    return crosstabs.withColumnRenamed("anchor_value", "chronic_value")


def patient_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the numeric attributes and five main diagnoses on pairwise-complete rows."""
    columns = (*NUMERIC_ATTRIBUTES, CHRONIC_DISEASE, *COMPARED_DIAGNOSIS_COLUMNS)
    return pearson_matrix(read_table(spark, data_dir, "patients"), columns)


def patient_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cramer's V (0 to 1) for each pair of categorical attributes, such as smoking and pension status.

    Values that differ only in case or surrounding whitespace are one category. Empty strings are treated as null.
    """
    labels = [normalize_label(name).alias(name) for name in PATIENT_CATEGORIES]
    return association_matrix(
        read_table(spark, data_dir, "patients").select(*labels), PATIENT_CATEGORIES
    )


def latest_patient_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest record and record count, so that charts can count people.

    All values come from the latest record; nulls are not filled from older records.
    """
    records = read_table(spark, data_dir, "patients").filter(
        "patientlinkid IS NOT NULL"
    )
    records = records.select("patientlinkid", *_SNAPSHOT_COLUMNS)
    return get_latest_records(
        records,
        ["patientlinkid"],
        _SNAPSHOT_COLUMNS,
        record_count=F.count_distinct("patientid"),
    )


def patient_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for cohorts defined by the quarter of each person's first record.

    The arrays and window partitions hold one entry per quarter, so their size is bounded by the number of quarters.
    """
    counts = (
        read_table(spark, data_dir, "patients")
        .filter(F.isnotnull("patientlinkid") & is_quarter("quartername"))
        .groupBy("patientlinkid")
        .agg(
            F.min("quartername").alias("cohort"),
            F.collect_set("quartername").alias("quarters"),
        )
        .select("cohort", F.explode("quarters").alias("seen"))
        .groupBy("cohort", "seen")
        .agg(F.count("*").alias("person_count"))
    )
    quarters_since = (quarter_number("seen") - quarter_number("cohort")).alias(
        "quarters_since"
    )
    # Every member has a record in the cohort's first quarter, so the maximum count is the cohort size.
    retention = F.col("person_count") / F.max("person_count").over(
        Window.partitionBy("cohort")
    )
    return counts.select(
        "cohort", quarters_since, "person_count", retention.alias("retention")
    )


def resolve_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link id to a single ``person_id`` using connected components.

    Re-registering a patient leaves a record under both of their link ids, and these links can chain to any length.
    The smallest link id in each component becomes the ``person_id``.
    """
    components = find_connected_components(
        read_table(spark, data_dir, "patients"), "patientlinkid", via="patientid"
    )
    return components.withColumnsRenamed(
        {"component": "person_id", "component_size": "link_count"}
    )
