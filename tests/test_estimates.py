"""Tests that approximate reports stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kerbside.operators import sketches
from kerbside.reports import estimates
from kerbside.sources.tables import table_path
from tests.support import collect_sorted_rows


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def read_columns(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pydict()


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_quantile(estimate, values, probability, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (
        probability + rank_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        probability - rank_error
    ) * len(values)


def test_patient_profile(spark, data_dir):
    patients = read_columns(data_dir, "patients")
    profile = estimates.approx_patient_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(patients)
    for row in profile:
        values = [value for value in patients[row.column_name] if value is not None]
        assert row.non_null == len(values)
        assert_close_count(row.distinct_estimate, len(set(map(str, values))))
        finite_values = [
            value
            for value in values
            if isinstance(value, (int, float)) and math.isfinite(value)
        ]
        for quartile, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            if finite_values and row.column_name not in ("patientid", "patientlinkid"):
                assert_quantile(quartile, finite_values, probability, 0.01)
            else:
                assert quartile is None


def test_duration_quantiles(spark, data_dir):
    observations = read_columns(data_dir, "observations")
    durations = defaultdict(list)
    for task, seconds in zip(observations["task"], observations["duration_sec"]):
        if seconds is not None and 0 <= seconds < math.inf:
            durations[task and task.split("|")[0]].append(seconds)
    result_rows = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert len(result_rows) == len(durations)
    for row in result_rows:
        values = durations[row.primary_task]
        assert (row.value_count, row.max_sec) == (len(values), max(values))
        for quantile, probability in (
            (row.p50_sec, 0.5),
            (row.p90_sec, 0.9),
            (row.p99_sec, 0.99),
        ):
            assert_quantile(quantile, values, probability, 0.002)


def test_frequent_values(spark, data_dir):
    observations = read_columns(data_dir, "observations")
    result_rows = estimates.approx_frequent_values(spark, data_dir).collect()
    for column in ("observer", "location", "task"):
        exact = Counter(value for value in observations[column] if value is not None)
        estimated = {
            row.frequent_value: row.count_estimate
            for row in result_rows
            if row.column_name == column
        }
        assert {
            value for value, count in exact.items() if count >= 0.01 * exact.total()
        } <= set(estimated)
        assert all(exact[value] >= 0.005 * exact.total() for value in estimated)
        assert all(
            abs(count - exact[value]) <= 0.005 * exact.total()
            for value, count in estimated.items()
        )


def test_patients_per_indicator(spark, data_dir, target):
    diagnoses = read_columns(data_dir, "diagnoses")
    link_ids = defaultdict(list)
    columns = (
        "patientlinkid",
        "diagnosis_indicator_name",
        "diagnosis_indicator_value",
        "received_at",
    )
    for link_id, name, value, received_at in zip(
        *(diagnoses[column] for column in columns)
    ):
        if link_id is not None and name is not None and value:
            link_ids[name, received_at.date().replace(day=1)].append(link_id)
    result_rows = estimates.approx_patients_per_indicator(
        spark, data_dir, target
    ).collect()
    assert (
        len(result_rows)
        == len(link_ids)
        == target.count(estimates.PERSON_SKETCHES_TABLE)
    )
    for row in result_rows:
        monthly_ids = link_ids[row.diagnosis, row.month_start]
        cumulative_ids = [
            link_ids[name, month]
            for name, month in link_ids
            if name == row.diagnosis and month <= row.month_start
        ]
        assert row.row_count == len(monthly_ids)
        assert_close_count(row.persons_estimate, len(set(monthly_ids)))
        assert_close_count(
            row.persons_to_date_estimate, len(set().union(*cumulative_ids))
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, 'shared', string(id)) AS login"
    )
    [(_, value, count)] = sketches.find_frequent_values(df, ["login"], 0.0075).collect()
    assert value == "shared" and abs(count - 5000) <= 500


def test_distinct_sketches_have_bounded_size_and_ignore_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "id DIV 150000 AS month", "id % 200000 AS person", "'x' AS name"
    )
    sketches_df, duplicated_sketches_df = (
        sketches.build_distinct_sketches(input_df, ["name", "month"], "person").drop(
            "row_count"
        )
        for input_df in (df, df.union(df).repartition(3))
    )
    assert sketches_df.selectExpr("max(length(summary))").first()[0] <= 129 * 1024
    result_rows = collect_sorted_rows(
        sketches.with_distinct_estimates(sketches_df, ["name"], "month")
    )
    assert result_rows == collect_sorted_rows(
        sketches.with_distinct_estimates(duplicated_sketches_df, ["name"], "month")
    )
    for (_, _, estimate, estimate_to_date), exact_to_date in zip(
        result_rows, [150_000, 200_000], strict=True
    ):
        assert_close_count(estimate, 150_000)
        assert_close_count(estimate_to_date, exact_to_date)
