"""Tests for profiles, statistics and reports against hand-computed results, covering nulls, ties and duplicates."""

from datetime import date, datetime
from math import inf, nan, sqrt

import pytest

from kerbside.operators import correlation, profiling
from kerbside.plans import exports
from kerbside.quality import deliveries
from kerbside.reports import coverage, indicators, observations, patients, shifts
from kerbside.sources.layouts import FEEDS
from kerbside.sources.tables import create_small_dataframe
from tests.records import LATER_RECEIVED_AT, SHIFT, talk
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows. The other tables are empty."""
    return lambda job, **tables: job(
        spark, write_tables(tmp_path, **{**dict.fromkeys(FEEDS, []), **tables})
    )


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_histogram_bins_include_lower_bound_and_floor_negative_values(spark):
    df = create_small_dataframe(
        spark, [(-1,), (0,), (4,), (4,), (5,), (None,)], "v int"
    )
    expected = [("v", -5, 0, 1, 0.2), ("v", 0, 5, 3, 0.6), ("v", 5, 10, 1, 0.2)]
    assert_same_rows(profiling.compute_histograms(df, {"v": 5}).collect(), expected)


def test_crosstabs_include_nulls(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (1, 1), (1, 0), (0, 0), (None, None)], "a int, b int"
    )
    expected = [
        ("b", 1, 1, 2, 2 / 3, 1.2),
        ("b", 1, 0, 1, 1 / 3, 1.2),
        ("b", 0, 0, 1, 1.0, 0.4),
    ]
    assert_same_rows(
        profiling.compute_crosstabs(df, "a", ["b"]).collect(),
        [*expected, ("b", None, None, 1, 1.0, 0.2)],
    )


def test_numeric_summary_interpolates_quartiles(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1), ("a", 1), ("a", 3), ("a", 7), ("a", None), (None, 5)],
        "k string, v int",
    )
    expected = [
        ("a", 4, 1, 7, 3.0, sqrt(8), 1.0, 2.0, 4.0),
        (None, 1, 5, 5, 5.0, None, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(
        profiling.compute_numeric_summary(df, ["k"], "v").collect(), expected
    )


def test_pearson_uses_pairwise_complete_rows(spark):
    rows = [
        (1.0, 1.0, 0.1),
        (2.0, 3.0, 0.1),
        (3.0, 2.0, None),
        (nan, 9.0, 0.1),
        (inf, None, None),
    ]
    result_df = correlation.pearson_matrix(
        create_small_dataframe(spark, rows, "a double, b double, c double"),
        ["c", "b", "a"],
    )
    assert_same_rows(
        result_df.collect(),
        [("a", "b", 3, 0.5), ("a", "c", 2, None), ("b", "c", 3, None)],
    )


def test_spearman_assigns_average_rank_to_ties(spark):
    # The mean-centred ranks are -1.5, 0, 0, 1.5 and -1.5, 0.5, -0.5, 1.5.
    rows = [(1, 7, 10), (2, 7, 30), (2, 7, 20), (999, 7, 40), (5, 7, None)]
    result_df = correlation.spearman(
        create_small_dataframe(spark, rows, "a int, b int, outcome int"),
        ["a", "b"],
        "outcome",
    )
    assert_same_rows(
        result_df.collect(), [("a", 4, 4.5 / sqrt(4.5 * 5)), ("b", 4, None)]
    )


def test_cramers_v_of_a_two_by_two_table(spark):
    rows = [
        *[("p", "x", "k")] * 3,
        ("p", "y", "k"),
        ("q", "x", "k"),
        *[("q", "y", "k")] * 3,
        (None, "z", None),
    ]
    result_df = correlation.association_matrix(
        create_small_dataframe(spark, rows, "a string, b string, c string"),
        ["a", "b", "c"],
    )
    assert_same_rows(
        result_df.collect(),
        [("a", "b", 8, (3 * 3 - 1) / 16), ("a", "c", 8, None), ("b", "c", 8, None)],
    )


def test_category_association_normalises_case_and_whitespace(run):
    pairs = [
        ("Yes", "Often"),
        ("YES", "Often "),
        (" yes", "Often"),
        ("Yes", "Never"),
        ("No", "often"),
        ("", "Never"),
    ]
    rows = records("smokingstatus alcoholstatus", *pairs, *[("No", "Never")] * 3)
    result_df = run(patients.patient_category_association, patients=rows)
    assert_same_rows(result_df.collect(), [("alcoholstatus", "smokingstatus", 8, 0.5)])


def test_correlation_excludes_sentinel_values_and_superseded_reports(run):
    reports = [
        (1, 1, 1),
        (2, 2, 3),
        (3, 50, 0),
        (3, 3, 2, LATER_RECEIVED_AT),
        (4, 999, 0),
        (5, 0, -1),
        (None, 70, 0),
    ]
    rows = records("shift_report_id health_education referrals received_at", *reports)
    result_df = run(shifts.shift_correlation_matrix, shift_reports=rows).filter(
        "pair_count > 0"
    )
    assert_same_rows(result_df.collect(), [("health_education", "referrals", 3, 0.5)])


def test_trends_include_large_values_and_exclude_sentinels(run):
    values = [
        (1, 1, 0),
        (2, 2, 5),
        (2, 2, 600, LATER_RECEIVED_AT),
        (3, 3, 1200),
        (4, 4, 999),
        (5, 5, -1),
        (6, 6, None),
    ]
    reports = [
        (report_id, f"{day}/3/2024 9:00:00 PM", *rest)
        for report_id, day, *rest in values
    ]
    rows = records(
        "shift_report_id shift_report_date turned_away received_at", *reports
    )
    expected = [
        (scope, None, None, 3, 600.0, 600 * 365.25) for scope in ("city", "site")
    ]
    assert_same_rows(
        run(shifts.turned_away_trends, shift_reports=rows).collect(), expected
    )


def test_turned_away_by_capture_applies_downward_corrections(run):
    values = [
        (1, "Hub", 9),
        (1, "Hub", 4, LATER_RECEIVED_AT),
        (2, "Hub", 999),
        (3, "Hub", 0),
        (4, "Van", 2),
        (4, "Van", 2),
    ]
    reports = [
        SHIFT | row
        for row in records("shift_report_id site turned_away received_at", *values)
    ]
    memo = talk(1, 60, 0, "Site memo", location="Hub")
    result_df = run(
        coverage.turned_away_by_capture, shift_reports=reports, observations=[memo]
    )
    assert_same_rows(
        result_df.collect(), [("Hub", True, 3, 1, 4, 2.0), ("Van", False, 1, 1, 2, 2.0)]
    )


def test_category_distribution_counts_case_variants_and_nulls_separately(run):
    result_df = run(
        patients.patient_category_distribution,
        patients=records("gender", ("F",), ("F",), ("f",), ()),
    )
    expected = [
        ("gender", "F", 2, 0.5),
        ("gender", "f", 1, 0.25),
        ("gender", None, 1, 0.25),
    ]
    assert_same_rows(result_df.filter("attribute = 'gender'").collect(), expected)


def test_calendar_weeks_begin_on_monday(run):
    sunday = "3/3/2024 11:59:59 PM"
    monday = "4/3/2024 12:00:00 AM"
    rows = records(
        "shift_report_id shift_report_date site",
        *[(1, sunday, "Hub")] * 2,
        (2, monday),
        (None, "junk"),
    )
    expected = [
        ("week", date(2024, 2, 26), 2, 1, 1),
        ("week", date(2024, 3, 4), 1, 1, 0),
        ("week", None, 1, 0, 0),
    ]
    assert_same_rows(
        run(shifts.shift_report_calendar, shift_reports=rows)
        .filter("grain = 'week'")
        .collect(),
        expected,
    )


def test_drilldown_distinguishes_subtotals_from_null_sites(run):
    rows = records(
        "city site turned_away",
        ("N", "Hub", 4),
        ("N", "Hub", 0),
        ("N", None, 2),
        ("N", None, None),
    )
    site_rows = [("site", "N", "Hub", 2, 1, 4, 2.0), ("site", "N", None, 2, 1, 2, 2.0)]
    expected = [
        *site_rows,
        ("city", "N", None, 4, 2, 6, 2.0),
        ("all", None, None, 4, 2, 6, 2.0),
    ]
    assert_same_rows(
        run(shifts.turned_away_drilldown, shift_reports=rows).collect(), expected
    )


def test_task_stats_skip_invalid_durations_and_group_deletions_separately(run):
    timings = [
        ("A|x|deep", 10.0),
        ("A|x", 30.0),
        ("A|x", -1.0),
        ("A|x", 5.0, "Delete"),
        ("A", nan),
    ]
    result_df = run(
        observations.task_duration_stats,
        observations=records("task duration_sec action", *timings),
    )
    expected_stats = [
        ("A", "x", False, 3, 40.0, 20.0, 30.0),
        ("A", "x", True, 1, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(
        result_df.collect(), [*expected_stats, ("A", None, False, 1, None, None, None)]
    )


def test_status_history_uses_latest_record_per_quarter(run):
    quarters = [
        (1, "2023-Q1", "On"),
        (2, "2023-Q2", "Off"),
        (3, "2023-Q2", "On"),
        (4, "2023-Q4"),
        (5, "Q1 2024", "On"),
    ]
    rows = [
        {"patientlinkid": 7} | row
        for row in records("patientid quartername activestatus", *quarters * 2)
    ]
    expected = [
        (7, "2023-Q1", "2023-Q4", "On", None, 2),
        (7, "2023-Q4", None, None, None, 1),
    ]
    assert_same_rows(
        run(exports.patient_status_history, patients=rows).collect(), expected
    )


def test_rollups_by_link_id_and_by_resolved_person(run):
    diagnoses = [
        (1, 10, "Asthma", 1),
        (3, 20, "Asthma", 1),
        (4, 20, "Asthma", 0),
        (None, None, "Asthma", 1),
    ]
    tables = {
        "patients": records("patientid patientlinkid", (2, 10), (2, 20)),
        "diagnoses": records(
            "patientid patientlinkid diagnosis_indicator_name diagnosis_indicator_value",
            *diagnoses,
        ),
    }
    null_key_row = (None, "Asthma", 1, None)
    expected_by_link_id = [(10, "Asthma", 1, 1), (20, "Asthma", 1, 3), null_key_row]
    assert_same_rows(
        run(indicators.diagnosis_rollup, **tables).collect(), expected_by_link_id
    )
    assert_same_rows(
        run(indicators.diagnosis_rollup_by_person, **tables).collect(),
        [(10, "Asthma", 1, 3), null_key_row],
    )


def test_distinguishes_exact_duplicates_from_redelivered_records(run):
    rows = records(
        "patientid received_at", (1,), (1,), (2,), (2, LATER_RECEIVED_AT), (3,), (), ()
    )
    result_df = run(deliveries.repeated_rows_report, medicines=rows).filter(
        "row_count > 0"
    )
    assert_same_rows(result_df.collect(), [("medicines", 7, 2, 3, 2, 1)])


def test_delays_are_counted_in_calendar_days(run):
    arrivals = [
        datetime(2024, 3, 9, 23, 59),
        datetime(2024, 3, 10),
        datetime(2024, 3, 10),
        datetime(2024, 3, 19),
    ]
    rows = [
        *(SHIFT | {"received_at": arrival} for arrival in arrivals),
        {"shift_report_date": "junk"},
    ]
    expected = [
        ("shift_reports", 0, 1, 0.25),
        ("shift_reports", 1, 2, 0.75),
        ("shift_reports", 10, 1, 1.0),
    ]
    assert_same_rows(
        run(deliveries.delivery_delays, shift_reports=rows).collect(), expected
    )
