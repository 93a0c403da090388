"""Tests for the dashboard extracts and the conversation gauge, using hand-computed expected results."""

from datetime import datetime

import pytest

from kerbside.models.gauge_weights import gauge_weights_from_ratings
from kerbside.reports import dashboard, gauge
from kerbside.sources.layouts import RAW_TABLES
from tests.records import LATER_RECEIVED_AT, SHIFT, talk
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def test_charts_aggregate_latest_records_by_normalized_label(spark, tmp_path, target):
    tables = {
        **dict.fromkeys(RAW_TABLES, []),
        "patients": [
            {"patientid": 1, "quartername": "2023-Q4", "activestatus": "Inactive"},
            {
                "patientid": 1,
                "quartername": "2023-q4",
                "activestatus": "ACTIVE ",
                "received_at": LATER_RECEIVED_AT,
            },
            {"patientid": 2, "quartername": "Q4 2023", "activestatus": "Active"},
            {"patientid": 3, "activestatus": ""},
        ],
        "medicines": [
            {
                "patientlinkid": link_id,
                "medicine_indicator_name": name,
                "medicine_indicator_value": value,
            }
            for link_id, name, value in [
                (1, "Inhaler", 1),
                (1, "INHALER", 2),
                (2, "Inhaler", 0),
            ]
        ],
        "shift_reports": [
            {**SHIFT, "turned_away": 9},
            {**SHIFT, "turned_away": 4, "received_at": LATER_RECEIVED_AT},
            {**SHIFT, "shift_report_id": 2, "turned_away": 2, "site": " HUB"},
            {**SHIFT, "shift_report_id": 3, "turned_away": 999},
        ],
        "observations": [
            talk(1, 0, 90, "Mood|Worry"),
            talk(2, 0, 60, "Mood"),
            talk(2, 0, 60, "Mood", action="Delete"),
            talk(3, 0, 30 * 3600, "Consult", task_type="STOPWATCH"),
            talk(4, 0, 600, "Consult", task_type="STOPWATCH"),
        ],
    }
    points_df = dashboard.exploratory_dashboard_extracts(
        spark, write_tables(tmp_path, **tables), target
    )

    def get_chart_rows(name):
        return collect_sorted_rows(
            points_df.filter(points_df.chart == name).drop("chart")
        )

    assert get_chart_rows("records_by_quarter_and_status") == [
        ("2023-Q4", "active", 2, 2, 1),
        ("unknown", "unknown", 1, 1, 1),
    ]
    assert get_chart_rows("people_by_medicine") == [("inhaler", "all", 1, 1, 1)]
    assert get_chart_rows("turned_away_by_site") == [("hub", "north", 2, 6, 3)]
    assert get_chart_rows("topic_minutes_by_hour") == [("00", "mood", 1, 1.5, 1.5)]
    outlier_row = ("consult (over 8 hours)", "unknown", 1, 1800, 1800)
    assert get_chart_rows("activity_minutes_by_role") == [
        ("consult", "unknown", 1, 10, 10),
        outlier_row,
    ]


def test_every_chart_has_unique_points_on_edge_case_data(spark, awkward_dir):
    points = collect_sorted_rows(
        dashboard.exploratory_dashboard_extracts(spark, awkward_dir),
        "chart",
        "label",
        "series",
    )
    charts = (
        *dashboard.PATIENT_CHARTS,
        *dashboard.SHIFT_CHARTS,
        *dashboard.OBSERVATION_CHARTS,
    )
    assert len(set(points)) == len(points)
    assert {name for name, _, _ in points} >= {chart.name for chart in charts}


def test_gauge_score_combines_non_null_components(spark, tmp_path):
    # The notes are synthetic test data.
    observations = [
        talk(1, 0, 0, "Site memo", task_type="MEMO", location="hub"),
        talk(
            2,
            60,
            180,
            "Rapport|Sport",
            notes="Calm at last, said thanks; still tense. Booked.",
        ),
        talk(3, 60, 180, "Mood|Grief"),
        talk(3, 60, 180, "Mood|Grief"),
        talk(4, 600, 20, "Rapport|Music", observer="b"),
        talk(5, 900, 20, "Mood|Anger"),
        talk(5, 900, 20, "Mood|Anger", action="Delete", received_at=LATER_RECEIVED_AT),
    ]
    reports = [
        {**SHIFT, "shift_rating": 1},
        {**SHIFT, "shift_rating": 4, "received_at": LATER_RECEIVED_AT},
    ]
    data_dir = write_tables(tmp_path, observations=observations, shift_reports=reports)
    scores_df = gauge.conversation_value_gauge(spark, data_dir)
    complete_score = 100 * (
        0.35 * 0.5 + 0.15 * 0.5 + 0.25 * 0.5 + 0.1 * 0.6 + 0.15 * 0.75
    )
    partial_score = 100 * (0.35 * 0.1 + 0.15 / 3) / 0.75
    assert_same_rows(
        scores_df.collect(),
        [
            (
                "a",
                "hub",
                datetime(2024, 3, 9, 0, 1),
                180,
                2,
                0.5,
                0.5,
                0.5,
                0.6,
                0.75,
                complete_score,
            ),
            (
                "b",
                None,
                datetime(2024, 3, 9, 0, 10),
                20,
                1,
                0.1,
                1 / 3,
                0.0,
                None,
                None,
                partial_score,
            ),
        ],
    )


def test_gauge_score_stays_in_range_on_edge_case_data(spark, awkward_dir):
    scores = [
        row.value_score
        for row in gauge.conversation_value_gauge(spark, awkward_dir).collect()
    ]
    assert scores and all(0 <= score <= 100 for score in scores)


def test_depth_gets_all_weight_when_ratings_depend_only_on_duration(spark, tmp_path):
    # These durations give depths of 1/4, 1/2 and 3/4. Each rating also has an incorrect earlier version and a sentinel row.
    rating_by_duration = {60: 1, 180: 2, 540: 3}
    observations = [
        talk(
            i, 600 * i, [*rating_by_duration][i % 3], "Rare" if i % 7 == 0 else "Usual"
        )
        for i in range(60)
    ]
    ratings = []
    for i, record in enumerate(observations):
        correction = {
            "rating_id": i,
            "rating": [*rating_by_duration.values()][i % 3],
            "received_at": LATER_RECEIVED_AT,
        }
        versions = [
            {"rating_id": i, "rating": 5 - i % 4},
            correction,
            {"rating_id": 99 + i, "rating": 999 * (i % 2)},
        ]
        ratings += [record | version for version in versions]
    data_dir = write_tables(
        tmp_path,
        observations=observations,
        conversation_ratings=ratings,
        shift_reports=[],
    )
    rows = gauge_weights_from_ratings(spark, data_dir).collect()
    expected = {**dict.fromkeys(gauge.WEIGHTS, 0), "depth": 1}
    assert {row.part: row.fitted_weight for row in rows} == pytest.approx(
        expected, abs=1e-9
    )
    assert rows[0].held_out_count > 5 and rows[0].fitted_correlation == pytest.approx(1)
