"""Tests for the command-line interface."""

import logging

from kerbside import catalog, cli
from kerbside.plans import loads, merges
from tests.awkward_extracts import TABLES, get_expected_loaded_rows
from tests.support import assert_same_rows, collect_sorted_rows, write_csv


def test_load_can_drop_deleted_rows_and_keep_one_row_per_report(extracts, target):
    path_args = [
        "--observations",
        extracts["observations"].path,
        "--shift-reports",
        extracts["shift_reports"].path,
    ]
    assert (
        cli.main(
            [
                "load",
                *path_args,
                "--folder",
                target.root,
                "--drop-deleted",
                "--one-row-per-report",
            ]
        )
        == 0
    )
    expected_rows = [
        row
        for row in get_expected_loaded_rows("observations", ["action", "id"])
        if row[0] != "Delete"
    ]
    assert_same_rows(
        collect_sorted_rows(target.read("TANDM_TASK"), "action", "id"), expected_rows
    )
    stored_ids = collect_sorted_rows(target.read(loads.SHIFT_TABLE), "shift_report_id")
    assert_same_rows(
        stored_ids, get_expected_loaded_rows("shift_reports", ["shift_report_id"])
    )


def test_load_writes_only_selected_tables(extracts, target, caplog):
    path_args = [
        "--observations",
        extracts["observations"].path,
        "--shift-reports",
        extracts["shift_reports"].path,
    ]
    assert (
        cli.main(
            ["load", *path_args, "--folder", target.root, "--tables", "TANDM_TASK"]
        )
        == 0
    )
    assert (
        target.exists("TANDM_TASK")
        and not target.exists("TANDM_MASTER")
        and not target.exists(loads.SHIFT_TABLE)
    )
    assert (
        f"TANDM_TASK: {len(TABLES['observations'])} rows (action string, id bigint"
        in caplog.text
    )


def test_failed_load_exits_nonzero_without_logging_credentials(
    spark, extracts, caplog, monkeypatch
):
    # These are dummy credentials.
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, "made-up-password")
    jdbc_args = [
        "--jdbc-url",
        "jdbc:derby:memory:missing;password=made-up-inline",
        "--user",
        "someone",
    ]
    with caplog.at_level(logging.INFO, "kerbside"):
        assert (
            cli.main(["load", "--medicines", extracts["medicines"].path, *jdbc_args])
            == 1
        )
    assert "not found" in caplog.text and "made-up" not in caplog.text


def test_run_and_stream_produce_same_rows_from_staged_data(extracts, target, tmp_path):
    data_args = ["--data", str(tmp_path / "data")]
    assert (
        cli.main(["stage", *data_args, "--diagnoses", extracts["diagnoses"].path]) == 0
    )
    assert (
        cli.main(["run", "diagnosis_rollup", *data_args, "--folder", target.root]) == 0
    )
    assert (
        cli.main(["stream", "diagnosis_rollup", *data_args, "--folder", target.root])
        == 0
    )
    report_df = target.read("REPORT_DIAGNOSIS_ROLLUP")
    assert (
        collect_sorted_rows(report_df)
        == collect_sorted_rows(
            target.read("PATIENT_DIAGNOSIS_AGG_LIVE"), *report_df.columns
        )
        != []
    )


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_merge_handles_out_of_order_deliveries(tmp_path, target):
    deliveries = {
        2: [
            ("Delete", 1, "", "2024-02-01T00:00:00"),
            ("", 2, "edited", "2024-02-01T00:00:00"),
        ],
        1: [("", record_id, "first", "2024-01-01T00:00:00") for record_id in (1, 2, 3)],
    }
    for delivery_id, rows in deliveries.items():
        path = write_csv(
            tmp_path / f"{delivery_id}.csv",
            ["Action", "ID", "Task", "Received At"],
            rows,
        )
        assert (
            cli.main(
                [
                    "merge",
                    "observations",
                    path,
                    "--delivery",
                    str(delivery_id),
                    "--folder",
                    target.root,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(merges.current_observations(target), "id", "task") == [
        (2, "edited"),
        (3, "first"),
    ]
    assert cli.main(["compact", "OBSERVATION_CURRENT", "--folder", target.root]) == 0
    assert collect_sorted_rows(target.read("OBSERVATION_CURRENT"), "id", "task") == [
        (1, None),
        (2, "edited"),
        (3, "first"),
    ]


def test_profile_prints_column_stats_for_any_extract(spark, tmp_path, capsys):
    path = write_csv(
        tmp_path / "vans.csv",
        ["Van Name", "Seats"],
        [("b", 1), ("b", 3), ("", 5), ("a", "")],
    )
    assert cli.main(["profile", path]) == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|van_name|1|3|1|2|b|2|NULL|" in output
    assert "|seats|2|3|1|3|1|1|1.0|5.0|3.0|2.0|2.0|3.0|4.0|" in output


def test_compact_preserves_row_count_and_lists_unused_files(spark, target, capsys):
    target.overwrite("T", spark.range(4, numPartitions=4))
    assert cli.main(["compact", "T", "--folder", target.root, "--sort-by", "id"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 4
    assert target.count("T") == 4
