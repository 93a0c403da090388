"""Tests for full loads and resumable loads."""

import uuid
from collections import Counter

import pytest

from kerbside.operators.families import FAMILY_TABLES
from kerbside.plans import loads, resume
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import FEEDS, INDICATORS
from kerbside.targets import FolderTarget
from tests.awkward_extracts import TABLES, get_expected_loaded_rows
from tests.support import assert_same_rows, collect_sorted_rows, write_csv


@pytest.fixture(scope="module")
def loaded(spark, extracts, tmp_path_factory):
    target = FolderTarget(spark, str(tmp_path_factory.mktemp("loaded")))
    return target, loads.load_extracts(extracts, target)


def test_all_fifteen_tables_are_written_and_reported(loaded):
    target, reports = loaded
    row_counts = [
        (table.name, report.extract.name, table.row_count)
        for report in reports
        for table in report.tables
    ]
    assert len(row_counts) == 15
    assert_same_rows(loads.count_stored_rows(target, reports).collect(), row_counts)
    assert {r.extract.name: r.extract.row_count for r in reports} == {
        feed: len(TABLES[feed]) for feed in FEEDS
    }


@pytest.mark.parametrize(
    "feed, table",
    [
        *(("patients", table) for table in FAMILY_TABLES),
        *((indicator.feed, indicator.detail_table) for indicator in INDICATORS),
        ("observations", "TANDM_MASTER"),
        ("observations", "TANDM_TASK"),
    ],
)
def test_load_preserves_source_values(loaded, feed, table):
    stored_df = loaded[0].read(table)
    source_columns = [name for name in stored_df.columns if name in FEEDS[feed]]
    assert_same_rows(
        stored_df.select(*source_columns).collect(),
        get_expected_loaded_rows(feed, source_columns),
    )


@pytest.mark.parametrize("kind", INDICATORS, ids=lambda indicator: indicator.feed)
def test_rollups_keep_latest_record_per_group(loaded, kind):
    ids_by_key = {}
    for *key, patient_id in get_expected_loaded_rows(
        kind.feed, [*kind.rollup_keys, "patientid"]
    ):
        if key[-1]:
            ids_by_key.setdefault(tuple(key), set()).add(patient_id)
    expected = [
        (*key, max(patient_ids - {None}, default=None))
        for key, patient_ids in ids_by_key.items()
    ]
    assert_same_rows(loaded[0].read(kind.rollup_table).collect(), expected)


def test_duplicate_shift_ids_fan_out_quadratically(loaded):
    id_counts = Counter(get_expected_loaded_rows("shift_reports", ["shift_report_id"]))
    expected = [
        (report_id, count * count)
        for (report_id,), count in id_counts.items()
        if report_id is not None
    ]
    assert_same_rows(
        loaded[0].read(loads.SHIFT_TABLE).groupBy("shift_report_id").count().collect(),
        expected,
    )


def test_rollup_only_load_matches_full_load_and_counts_all_source_rows(
    extracts, loaded, target
):
    table = INDICATORS[0].rollup_table
    report = loads.load_feed("diagnoses", extracts["diagnoses"], target, [table])
    assert target.read(table).columns == loaded[0].read(table).columns
    assert collect_sorted_rows(target.read(table)) == collect_sorted_rows(
        loaded[0].read(table)
    )
    assert report.extract.row_count == len(TABLES["diagnoses"])


def test_reload_overwrites_unless_append_is_set(extracts, target):
    for append in (False, False, True):
        report = loads.load_file(
            extracts["shift_reports"],
            target,
            "SITES",
            ["SITE"],
            FEEDS["shift_reports"],
            append,
        )
    assert_same_rows(
        target.read("SITES").collect(),
        2 * get_expected_loaded_rows("shift_reports", ["site"]),
    )
    assert (report.extract.row_count, len(report.extract.schema)) == (
        len(TABLES["shift_reports"]),
        24,
    )


def test_rejects_table_without_source_extract(extracts, target):
    with pytest.raises(ValueError, match="TANDM_TASK"):
        loads.load_extracts({"patients": extracts["patients"]}, target, ["TANDM_TASK"])


class SimulatedWriteError(Exception):
    """Raised to simulate a write failure during a load."""


def inject_partial_write_failure(monkeypatch, target, failing_table):
    """Patch the next overwrite of the given table to write at most one row and then raise."""
    original_overwrite = type(target).overwrite

    def failing_overwrite(self, table, df):
        if table == failing_table:
            monkeypatch.undo()
            original_overwrite(self, table, df.limit(1))
            raise SimulatedWriteError
        original_overwrite(self, table, df)

    monkeypatch.setattr(type(target), "overwrite", failing_overwrite)


def resume_and_get_written_tables(feed, extract, target):
    return [table.name for table in resume.resume_load(feed, extract, target)]


def test_failed_load_resumes_from_first_incomplete_table(tmp_path, target, monkeypatch):
    extract = Extract(
        write_csv(
            tmp_path / "p.csv",
            ["PatientID", "Age", "MBS_ConsultCount"],
            [(1, 30, 2), (2, 40, 0)],
        )
    )
    inject_partial_write_failure(monkeypatch, target, "PATIENT_MBS_METRICS")
    with pytest.raises(SimulatedWriteError):
        resume.resume_load("patients", extract, target)
    first_run_tables = list(FAMILY_TABLES)[:3]
    remaining_tables = list(FAMILY_TABLES)[3:]
    assert collect_sorted_rows(
        resume.describe_completed_tables("patients", target), "table_name"
    ) == [(table,) for table in sorted(first_run_tables)]

    assert (
        resume_and_get_written_tables("patients", extract, target) == remaining_tables
    )
    assert resume_and_get_written_tables("patients", extract, target) == []
    completed_df = resume.describe_completed_tables("patients", target).select(
        "table_name", "finished_in_run", "row_count"
    )
    assert_same_rows(
        completed_df.collect(),
        [(table, 1 if table in first_run_tables else 2, 2) for table in FAMILY_TABLES],
    )


def test_resume_reloads_tables_overwritten_by_another_load(tmp_path, target):
    header = [
        "PatientID",
        "PatientLinkID",
        "Medicine Indicator Name",
        "Medicine Indicator Value",
    ]
    extract, other_extract = (
        Extract(write_csv(tmp_path / f"{n}.csv", header, [(n, n, "Inhaler", 1)]))
        for n in (1, 2)
    )
    medicine_tables = resume_and_get_written_tables("medicines", extract, target)
    loads.load_feed("medicines", other_extract, target)
    assert (
        resume_and_get_written_tables("medicines", extract, target) == medicine_tables
    )
    loads.load_file(other_extract, target, "PATIENT_MEDICINE")
    assert resume_and_get_written_tables("medicines", extract, target) == [
        "PATIENT_MEDICINE"
    ]
    assert [
        collect_sorted_rows(target.read(table), "patientid")
        for table in medicine_tables
    ] == [[(1,)], [(1,)]]


def test_fingerprint_changes_when_file_or_options_change(spark, tmp_path):
    extract = Extract(write_csv(tmp_path / "p.csv", ["PatientID"], [(1,)]))
    original_fingerprint = resume.fingerprint(spark, extract)
    assert resume.fingerprint(spark, extract) == original_fingerprint
    assert (
        resume.fingerprint(spark, extract, loads.LoadOptions(drop_deleted=True))
        != original_fingerprint
    )
    write_csv(tmp_path / "p.csv", ["PatientID"], [(2,)])
    assert resume.fingerprint(spark, extract) != original_fingerprint
