"""Reports that relate diagnoses, medicines and immunisations to each other and to the patient records.

Indicator rows are deduplicated by name per person or record before any join. This limits skew from anonymous
walk-ins, who share one link id: that key has at most one row per indicator name.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.names import to_lower_alphanumeric
from kerbside.operators.columns import unpivot_columns
from kerbside.operators.families import get_family_columns
from kerbside.operators.indicators import (
    collect_name_sets,
    filter_present,
    get_present_indicators,
    rollup,
)
from kerbside.operators.pairs import count_cooccurrences, count_cross_pairs
from kerbside.reports.patients import resolve_patient_links
from kerbside.sources.layouts import (
    CHRONIC_DISEASE,
    DIAGNOSIS,
    IMMUNISATION,
    MEDICINE,
    Indicator,
)
from kerbside.sources.tables import read_table, create_small_dataframe
from kerbside.workspace import materialize


def _read_indicator_names(
    spark: SparkSession,
    data_dir: str,
    indicator: Indicator,
    key_column: str = "patientlinkid",
) -> DataFrame:
    return get_present_indicators(
        read_table(spark, data_dir, indicator.feed), indicator, key_column
    )


def _read_name_sets_per_person(
    spark: SparkSession, data_dir: str, indicator: Indicator
) -> DataFrame:
    return collect_name_sets(
        _read_indicator_names(spark, data_dir, indicator),
        "patientlinkid",
        indicator.kind,
    )


def _build_diagnosis_baskets(
    spark: SparkSession, data_dir: str, key_column: str
) -> DataFrame:
    """Materialize a basket of diagnosis ``items`` per record or person. Keys with no diagnosis get an empty basket."""
    diagnoses = read_table(spark, data_dir, DIAGNOSIS.feed).filter(
        f"{key_column} IS NOT NULL"
    )
    items = diagnoses.selectExpr(
        key_column,
        f"if({DIAGNOSIS.value_column} <> 0, {DIAGNOSIS.name_column}, null) AS items",
    )
    return materialize(
        collect_name_sets(items.distinct(), key_column, "items").select("items"),
        "baskets",
    )


def diagnosis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the raw table to each person's positive diagnoses with their latest record."""
    return rollup(read_table(spark, data_dir, DIAGNOSIS.feed), DIAGNOSIS)


def diagnosis_rollup_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis rollup with duplicate registrations merged under each person's lowest link id."""
    person_id = F.coalesce("person_id", "patientlinkid").alias("person_id")
    return (
        diagnosis_rollup(spark, data_dir)
        .join(resolve_patient_links(spark, data_dir), "patientlinkid", "left")
        .groupBy(person_id, DIAGNOSIS.name_column, DIAGNOSIS.value_column)
        .agg(F.max("patientid").alias("patientid"))
    )


def patient_care_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per person with record, diagnosis, medicine and immunisation counts.

    Indicators are counted by distinct name. People who appear only in the indicator extracts are excluded.
    """
    people = (
        read_table(spark, data_dir, "patients")
        .filter("patientlinkid IS NOT NULL")
        .groupBy("patientlinkid")
        .agg(
            F.count_distinct("patientid").alias("record_count"),
            F.max("patientid").alias("latest_patientid"),
        )
    )
    summary = people.join(
        _read_name_sets_per_person(spark, data_dir, DIAGNOSIS), "patientlinkid", "left"
    )
    for indicator in (MEDICINE, IMMUNISATION):
        counts = (
            _read_indicator_names(spark, data_dir, indicator)
            .groupBy("patientlinkid")
            .agg(F.count("*").alias(indicator.feed))
        )
        summary = summary.join(counts, "patientlinkid", "left")
    return summary.selectExpr(
        *people.columns,
        "bigint(coalesce(array_size(diagnosis), 0)) AS diagnosis_count",
        "coalesce(medicines, 0) AS medicine_count",
        "coalesce(immunisations, 0) AS immunisation_count",
        "array_join(diagnosis, '|') AS diagnosis_names",
    )


def diagnosis_prevalence_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of patient records with each diagnosis per quarter.

    Diagnoses are joined to records on ``patientid``. A record listed under two quarters counts in both.
    """
    records = read_table(spark, data_dir, "patients").select("patientid", "quartername")
    records = records.filter(
        "patientid IS NOT NULL AND quartername IS NOT NULL"
    ).distinct()
    quarter_counts = records.groupBy("quartername").agg(
        F.count("*").alias("quarter_records")
    )
    return (
        records.join(
            _read_indicator_names(spark, data_dir, DIAGNOSIS, "patientid"), "patientid"
        )
        .groupBy("quartername", "diagnosis")
        .agg(F.count("*").alias("positive_records"))
        .join(quarter_counts, "quartername")
        .selectExpr("*", "positive_records / quarter_records AS prevalence")
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people with each pair of diagnoses and compute the pair's lift.

    ``lift`` is 1 for statistically independent diagnoses. The baseline population is everyone in the diagnosis
    extract, including people with no positive diagnosis.
    """
    baskets = _build_diagnosis_baskets(spark, data_dir, "patientlinkid")
    return count_cooccurrences(baskets, "items").selectExpr(
        "a AS diagnosis_a",
        "b AS diagnosis_b",
        "pair_count AS both_count",
        "a_count",
        "b_count",
        f"double(pair_count) * {baskets.count()} / (double(a_count) * b_count) AS lift",
    )


def diagnosis_medicine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of people with each diagnosis who receive each medicine."""
    diagnoses = _read_indicator_names(spark, data_dir, DIAGNOSIS)
    diagnosis_counts = diagnoses.groupBy("diagnosis").agg(
        F.count("*").alias("diagnosed_count")
    )
    treated_people = collect_name_sets(diagnoses, "patientlinkid", "diagnosis").join(
        _read_name_sets_per_person(spark, data_dir, MEDICINE), "patientlinkid"
    )
    return (
        count_cross_pairs(treated_people, "diagnosis", "medicine")
        .withColumnRenamed("pair_count", "person_count")
        .join(diagnosis_counts, "diagnosis")
        .selectExpr("*", "person_count / diagnosed_count AS share")
    )


def immunisation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of each vaccine among people with and without chronic disease.

    A person has a chronic disease if any of their records is flagged. Vaccines with no recipients have 0 coverage.
    """
    people = (
        read_table(spark, data_dir, "patients")
        .filter("patientlinkid IS NOT NULL")
        .groupBy("patientlinkid")
        .agg(F.expr(f"count_if({CHRONIC_DISEASE} <> 0) > 0 AS chronic"))
    )
    # Null out the join key on rows without a dose, so the vaccine stays in the output but matches no person.
    doses = read_table(spark, data_dir, IMMUNISATION.feed).selectExpr(
        f"{IMMUNISATION.name_column} AS vaccine",
        f"if({IMMUNISATION.value_column} <> 0, patientlinkid, null) AS patientlinkid",
    )
    counts_by_condition = F.expr("array(count_if(NOT chronic), count_if(chronic))")
    vaccine_counts = (
        doses.filter("vaccine IS NOT NULL")
        .distinct()
        .join(people, "patientlinkid", "left")
        .groupBy("vaccine")
        .agg(counts_by_condition.alias("immunised"))
        .withColumn("population", people.agg(counts_by_condition).scalar())
    )
    return (
        vaccine_counts.selectExpr(
            "vaccine",
            "immunised",
            "posexplode(population) AS (condition, person_count)",
        )
        .filter("person_count > 0")
        .selectExpr(
            "vaccine",
            "condition = 1 AS chronic",
            "person_count",
            "immunised[condition] AS immunised_count",
        )
        .selectExpr("*", "immunised_count / person_count AS coverage")
    )


def reconcile_diagnosis_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the wide extract and the diagnosis extract, by record and diagnosis column.

    Names map to columns regardless of case or spacing, e.g. ``Drug Abuse`` to ``diag_drugabuseind``. A missing
    diagnosis row is treated as negative, but a null flag is unknown and is not compared.
    """
    patients = read_table(spark, data_dir, "patients")
    keys = ["patientid", "indicator"]
    wide_flags = unpivot_columns(
        patients,
        ["patientid"],
        get_family_columns(patients.columns, "diag"),
        "indicator",
        "flag",
    )
    wide_flags = wide_flags.filter("flag IS NOT NULL").selectExpr(
        *keys, "flag <> 0 AS wide_positive", "false AS long_positive"
    )
    flag_name = F.concat(
        F.lit("diag_"), to_lower_alphanumeric(DIAGNOSIS.name_column), F.lit("ind")
    )
    long_flags = filter_present(
        read_table(spark, data_dir, DIAGNOSIS.feed), DIAGNOSIS
    ).withColumn("indicator", flag_name)
    long_flags = long_flags.selectExpr(
        *keys, "boolean(null) AS wide_positive", "true AS long_positive"
    )
    return (
        wide_flags.unionByName(long_flags)
        .filter("patientid IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.bool_or("wide_positive").alias("wide_positive"),
            F.bool_or("long_positive").alias("long_positive"),
        )
        .filter("wide_positive <> long_positive")
    )


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, min_records: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine frequent diagnosis itemsets of any size from the patient records using FP-growth.

    An itemset must occur in at least ``min_records`` records and ``min_percent`` of all records. Counts are exact.
    """
    baskets = _build_diagnosis_baskets(spark, data_dir, "patientid")
    total_records = baskets.count()
    min_count = max(min_records, -(-total_records * min_percent // 100))
    if min_count > total_records:
        itemsets = create_small_dataframe(spark, [], "items array<string>, freq bigint")
    else:
        # Spark rounds up when converting support to a count, so subtract 0.5 to get exactly ``min_count``.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / total_records)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.selectExpr(
        "array_join(sort_array(items), '|') AS diagnosis_set",
        "size(items) AS set_size",
        "freq AS record_count",
        f"freq / {total_records} AS support",
    )
