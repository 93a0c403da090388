"""CLI tests for reports on loaded tables and for running the study with custom task types."""

from datetime import datetime

import pytest

from kerbside import cli
from kerbside.operators.observations import TaskTypes
from kerbside.plans.study import warn_on_missing_task_types
from kerbside.reports import dashboard
from kerbside.sources.layouts import FEEDS
from kerbside.sources.tables import create_small_dataframe
from kerbside.targets import FolderTarget
from tests.records import LATER_RECEIVED_AT, SHIFT, talk
from tests.support import (
    DEFAULT_RECEIVED_AT,
    collect_sorted_rows,
    write_csv,
    write_tables,
)

HUB_TASK_FIELDS = {"location": "Hub", "observed": "Nurse", "task_type": "SAID"}
TIMED_TASK_FIELDS = HUB_TASK_FIELDS | {"task_type": "CLOCK"}

TABLES = {
    "patients": [
        {"patientid": 1, "patientlinkid": 10, "gender": "Male"},
        {
            "patientid": 2,
            "patientlinkid": 10,
            "gender": " FEMALE",
            "diag_chronicdiseaseind": 1,
        },
        *[
            {
                "patientid": 3,
                "patientlinkid": 20,
                "gender": "Female",
                "diag_chronicdiseaseind": 0,
            }
        ]
        * 2,
        {"patientid": 4, "patientlinkid": 30},
    ],
    "diagnoses": [
        {
            "patientlinkid": link_id,
            "diagnosis_indicator_name": "Asthma",
            "diagnosis_indicator_value": value,
        }
        for link_id, value in [(10, 1), (10, 2), (20, 0), (30, 1), (40, 1), (None, 1)]
    ],
    "medicines": [],
    "immunisations": [],
    "shift_reports": [
        SHIFT | {"turned_away": 9},
        SHIFT | {"turned_away": 4, "received_at": LATER_RECEIVED_AT},
    ],
    "observations": [
        talk(1, 0, 100, "Consult", **TIMED_TASK_FIELDS),
        talk(2, 80, 50, "Mood|Worry", **HUB_TASK_FIELDS),
        talk(2, 80, 30, "Mood|Grief", **HUB_TASK_FIELDS | {"observed": "NURSE "}),
        talk(3, 200, 10, "Mood", action="Delete", **HUB_TASK_FIELDS),
        talk(4, 7200, 10, "Mood", **HUB_TASK_FIELDS),
        talk(5, 300, 7, "Other", **HUB_TASK_FIELDS | {"task_type": "TOPIC"}),
    ],
}


@pytest.fixture(scope="module")
def options(tmp_path_factory):
    extract_dir = tmp_path_factory.mktemp("small-extracts")
    options = {}
    for feed, rows in TABLES.items():
        values = [
            [
                {"received_at": DEFAULT_RECEIVED_AT, **row}.get(name)
                for name in FEEDS[feed]
            ]
            for row in rows
        ]
        csv_rows = [
            [
                value.isoformat() if isinstance(value, datetime) else value
                for value in row
            ]
            for row in values
        ]
        options[feed] = (
            f"--{feed.replace('_', '-')}={write_csv(extract_dir / f'{feed}.csv', list(FEEDS[feed]), csv_rows)}"
        )
    return options


@pytest.fixture(scope="module")
def loaded(spark, options, tmp_path_factory):
    target = FolderTarget(spark, str(tmp_path_factory.mktemp("small-load")))
    assert cli.main(["load", *options.values(), "--folder", target.root]) == 0
    return target


def test_patients_are_grouped_by_latest_record(loaded):
    assert (
        cli.main(["report", "indicators_by_patient_group", "--folder", loaded.root])
        == 0
    )
    assert collect_sorted_rows(
        loaded.read("REPORT_INDICATORS_BY_PATIENT_GROUP").filter("attribute = 'gender'")
    ) == [
        ("gender", None, "diagnosis", "Asthma", 1, 1, 1),
        ("gender", "female", "diagnosis", "Asthma", 1, 2, 0.5),
    ]


def test_shift_activity_deduplicates_by_longest_duration(loaded):
    assert cli.main(["report", "shift_activity", "--folder", loaded.root]) == 0
    expected = [(1, "Consult", 1, 100), (1, "Mood", 1, 50), (1, "Other", 1, 7)]
    assert collect_sorted_rows(loaded.read("REPORT_SHIFT_ACTIVITY")) == expected


def test_dashboard_extracts_match_for_loaded_and_raw_tables(spark, loaded, tmp_path):
    all_tables_dir = write_tables(tmp_path / "all", **TABLES)
    observations_dir = write_tables(
        tmp_path / "one", observations=TABLES["observations"]
    )
    points = collect_sorted_rows(
        dashboard.exploratory_dashboard_extracts(spark, observations_dir, loaded=loaded)
    )
    assert points == collect_sorted_rows(
        dashboard.exploratory_dashboard_extracts(spark, all_tables_dir)
    )
    assert (
        "chronic_disease_by_age_and_gender",
        "unknown",
        "female",
        2,
        1,
        0.5,
    ) in points
    assert ("turned_away_by_site", "hub", "north", 1, 4, 4) in points


def test_study_uses_custom_task_types(options, target, caplog):
    extract_args = [options["observations"], options["shift_reports"]]
    task_type_args = ["--topic-type=SAID", "--activity-type=CLOCK"]
    assert (
        cli.main(["study", *extract_args, *task_type_args, "--folder", target.root])
        == 0
    )
    assert collect_sorted_rows(target.read("REPORT_TALK_BY_ROLE")) == [
        ("nurse", 1, 20, 40, 80)
    ]
    assert collect_sorted_rows(target.read("REPORT_TOPICS_WITHIN_ACTIVITIES")) == [
        ("Consult", "Mood", 2, 40)
    ]
    assert collect_sorted_rows(target.read("REPORT_TOPIC_TRANSITIONS")) == [
        ("Mood", "Mood", 1, 1)
    ]
    assert collect_sorted_rows(target.read("REPORT_PARALLEL_ACTIVITY_TIME")) == [
        ("a", 1, 100, 0, 1)
    ]
    assert collect_sorted_rows(
        target.read("REPORT_CONVERSATION_EPISODES"), "topic_count"
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        target.read("REPORT_CONVERSATION_DEPTH_BY_STAFFING")
    ) == [(None, None, 1, 2, 40, 50)]
    assert (
        target.exists("REPORT_TOPIC_COOCCURRENCE")
        and "no observation has" not in caplog.text
    )


def test_missing_task_type_warning_lists_most_common_types(spark, caplog):
    df = create_small_dataframe(
        spark, [("SAID",), ("SAID",), ("CLOCK",), (None,)], "task_type string"
    )
    warn_on_missing_task_types(df, TaskTypes(activity="CLOCK"))
    assert caplog.messages == [
        "no observation has the task type 'TOPIC'; the most common ones are ['SAID', 'CLOCK']"
    ]
