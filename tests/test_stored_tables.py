"""Tests for the tables that quality checks, exports and merges write to their target."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kerbside.operators.families import FAMILY_TABLES
from kerbside.plans import exports, merges
from kerbside.plans import uploads as upload_loads
from kerbside.quality import audits
from kerbside.quality import uploads as upload_checks
from kerbside.sources.layouts import MEDICINE
from kerbside.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    format_observation_time,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)


def upload(file_id, feed, content):
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": "upload.csv",
        "content": content,
    }


def test_malformed_lines_are_quarantined(spark, tmp_path, target):
    # The second and third data lines are intentionally malformed.
    data_dir = write_tables(
        tmp_path,
        extract_files=[upload(1, "observations", 'ID,Task\n1,A\n2,"B\n\n3\n,\n')],
    )
    malformed_lines = [(1, 2, '2,"B', "misquoted"), (1, 3, "3", "ragged")]
    upload_checks.validate_extract_files(spark, data_dir, target)
    assert (
        collect_sorted_rows(target.read(upload_checks.LINE_QUARANTINE))
        == malformed_lines
    )
    assert collect_sorted_rows(target.read(upload_checks.VERDICTS_TABLE)) == [
        (1, 4, 1, 1, 1, 1, "damaged")
    ]
    assert collect_sorted_rows(
        upload_loads.csv_scan_typed(spark, data_dir, target), "id", "task"
    ) == [(None, None), (1, "A")]
    assert (
        collect_sorted_rows(target.read(upload_loads.UNSOUND_OBSERVATION_LINES))
        == malformed_lines
    )


def test_schema_drift_is_resolved_by_column_name(spark, tmp_path, target):
    # The first and last files are intentionally malformed.
    duplicate_content = "DIAG-New,PATIENTID\r\n7,2"
    contents = [
        "PatientID,DIAG_A\n1,0\nshort",
        duplicate_content,
        duplicate_content,
        "Age,AGE\n1,2",
    ]
    data_dir = write_tables(
        tmp_path,
        extract_files=[upload(i, "patients", text) for i, text in enumerate(contents)],
    )
    upload_loads.load_drifting_patient_files(spark, data_dir, target)
    diagnoses = collect_sorted_rows(
        target.read("PATIENT_DIAG_METRICS"), "patientid", "diag_a", "diag_new"
    )
    assert diagnoses == [("1", "0", None), ("2", None, "7")]
    assert collect_sorted_rows(target.read(upload_loads.REFUSED_PATIENT_FILES)) == [
        (3, "Age,AGE", "repeated_name")
    ]
    assert collect_sorted_rows(target.read(upload_loads.UNSOUND_PATIENT_LINES)) == [
        (0, 2, "short", "ragged")
    ]


def test_upload_load_fully_overwrites_previous_load(spark, tmp_path, target):
    row_counts = []
    for run, content in enumerate(
        ["PatientID,DIAG_A\n1,0", "Age,Gender\n3,x\n4,y", "Age,AGE\n1,2"]
    ):
        data_dir = write_tables(
            tmp_path / str(run), extract_files=[upload(1, "patients", content)]
        )
        upload_loads.load_drifting_patient_files(spark, data_dir, target)
        row_counts.append([target.count(table) for table in FAMILY_TABLES])
    assert row_counts == [[1] * 6, [2, 0, 0, 0, 0, 0], [0] * 6]
    assert target.read("PATIENT_DIAG_METRICS").columns == [
        "patientid",
        "patientlinkid",
        "quartername",
    ]


def test_collects_all_column_names_from_very_wide_uploads(spark):
    files_df = spark.range(1).selectExpr(
        "transform(sequence(1, 20000), at -> 'c' || at) AS names"
    )
    assert upload_loads._collect_column_names(files_df) == [
        f"c{i}" for i in range(1, 20_001)
    ]


def test_unparseable_timestamps_are_quarantined(spark, tmp_path, target):
    observations = [
        {"id": 1, "start_time": "soon", "end_time": format_observation_time(0)}
    ] * 2
    data_dir = write_tables(
        tmp_path,
        observations=observations,
        shift_reports=[{"shift_report_id": 2, "end_time": ""}],
    )
    audits.time_parse_audit(spark, data_dir, target)
    expected = [
        ("observations", "start_time", 1, "soon", 2),
        ("shift_reports", "end_time", 2, "", 1),
    ]
    assert collect_sorted_rows(target.read(audits.REJECTED_TIMES)) == expected


def test_every_observation_is_either_clean_or_quarantined(spark, awkward_dir, target):
    audits.observation_quality_audit(spark, awkward_dir, target)
    clean_df = audits.read_clean_observations(target)
    quarantined_df = audits.read_quarantined_observations(target)
    combined_df = clean_df.unionByName(quarantined_df.drop("problems"))
    assert_same_rows(
        combined_df.collect(), read_table(spark, awkward_dir, "observations").collect()
    )
    assert collect_sorted_rows(
        audits.with_problems(clean_df).select("problems").distinct()
    ) == [("",)]


def test_indicator_rows_failing_integrity_check_are_quarantined(
    spark, awkward_dir, target
):
    summary_df = audits.indicator_integrity_check(spark, awkward_dir, target).filter(
        "finding <> 'ok'"
    )
    quarantine_counts_df = (
        target.read(audits.INDICATOR_QUARANTINE)
        .groupBy("table_name", "finding")
        .count()
    )
    assert collect_sorted_rows(quarantine_counts_df) == collect_sorted_rows(
        summary_df, "table_name", "finding", "row_count"
    )
    assert quarantine_counts_df.count() == 9


def test_export_overwrites_previous_export_and_supports_partition_pruning(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    first_run_times = ["2023-Jan-05 10:00:00", "2024-Feb-01 00:00:00"]
    second_run_times = ["2024-Feb-29 23:59:59", "2024-Mar-01 00:00:00", "junk"]
    for run, start_times in enumerate([first_run_times, second_run_times]):
        data_dir = write_tables(
            tmp_path / str(run),
            observations=[{"start_time": start} for start in start_times],
        )
        months_df = exports.export_observation_folders(spark, data_dir, str(export_dir))
    assert collect_sorted_rows(months_df, "start_month") == [
        ("2024-02",),
        ("2024-03",),
        ("unknown",),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(export_dir)), "start_time") == [
        (start,) for start in second_run_times
    ]
    assert len([path for path in export_dir.rglob("*") if path.is_dir()]) == 3
    with pytest.raises(FileExistsError, match="other than an earlier export"):
        exports.export_observation_folders(spark, data_dir, data_dir)
    february_df = exports.read_month(spark, str(export_dir), "2024-02")
    assert collect_sorted_rows(february_df, "start_time") == [("2024-Feb-29 23:59:59",)]
    assert "PartitionFilters: [isnotnull(start_month" in get_physical_plan(february_df)


def test_pruning_drops_sparse_columns_and_preserves_row_count(
    spark, awkward_dir, target
):
    exports.prune_sparse_columns(spark, awkward_dir, target)
    expected_df = read_table(spark, awkward_dir, "patients").drop("diag_scurvyind")
    assert target.read(exports.PRUNED_PATIENTS).columns == expected_df.columns
    assert target.count(exports.PRUNED_PATIENTS) == expected_df.count()


def test_tombstone_supersedes_only_older_versions(spark, tmp_path, target):
    def merge_delivery(day, action=None):
        rows = [
            {"id": 1, "action": action, "received_at": datetime(2024, 1, day)},
            {"id": None},
        ]
        data_dir = write_tables(tmp_path / str(day), observations=rows)
        merges.merge_observations(
            target, read_table(spark, data_dir, "observations"), delivery=day
        )
        return [
            row.received_at.day for row in merges.current_observations(target).collect()
        ]

    assert [
        merge_delivery(2),
        merge_delivery(3, "Delete"),
        merge_delivery(1),
        merge_delivery(4),
        merge_delivery(4),
    ] == [[2], [], [], [4], [4]]
    assert collect_sorted_rows(
        merges.OBSERVATIONS_WITHOUT_ID.read(target), "delivery"
    ) == [(1,), (2,), (3,), (4,)]


def merge_medicines(target, rows, delivery):
    merges.merge_rollup(target, MEDICINE, rows, delivery)


@pytest.mark.parametrize(
    "feed, merge, table",
    [
        ("shift_reports", merges.merge_shift_reports, merges.CURRENT_SHIFTS),
        ("medicines", merge_medicines, merges.merged_rollup(MEDICINE)),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, target, feed, merge, table
):
    rows = read_table(spark, awkward_dir, feed)
    in_first_delivery = F.year("received_at") < 2024
    results = []
    for scenario, delivery_order in {"in_order": [1, 2], "muddled": [2, 1, 2]}.items():
        scenario_target = type(target)(spark, f"{target.root}/{scenario}")
        for delivery in delivery_order:
            merge(
                scenario_target,
                rows.filter(in_first_delivery if delivery == 1 else ~in_first_delivery),
                delivery,
            )
        results.append(collect_sorted_rows(table.read(scenario_target)))
    assert results[0] == results[1]
