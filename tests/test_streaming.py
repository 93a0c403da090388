"""Streaming tests for late-arriving data, corrections, restarts and retries of partially failed micro-batches."""

from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.functions.times import DAY
from kerbside.operators.observations import MASTER_COLUMNS, MASTER_TABLE, TASK_TABLE
from kerbside.sources.arrivals import read_file_stream
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import MEDICINE, OBSERVATIONS, RAW_TABLES
from kerbside.sources.tables import create_small_dataframe
from kerbside.streaming import (
    batches,
    indicators,
    matching,
    observations,
    shifts,
    uploads,
)
from kerbside.targets import FolderTarget
from tests.support import (
    format_observation_time,
    collect_sorted_rows,
    count_scanned_rows,
    write_csv,
    write_tables,
)

DAYS = [datetime(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Write rows to the input directory, then restart the streaming query and process all available data."""
    delivery_ids = count()

    def write_and_process(start_query, **tables):
        write_tables(tmp_path / "inbox" / str(next(delivery_ids)), **tables)
        streams = [
            read_file_stream(
                spark, f"{tmp_path}/inbox/*/{name}.parquet", RAW_TABLES[name]
            )
            for name in tables
        ]
        start_query(*streams, target).awaitTermination()

    return write_and_process


@pytest.fixture
def fail_once_at(monkeypatch):
    """Inject a failure into the next write to a table, either before or after the write takes effect."""

    def inject_failure(failing_table, after_writing=False):
        original_write = FolderTarget._write

        def failing_write(self, table, *args, **kwargs):
            if table != failing_table or after_writing:
                original_write(self, table, *args, **kwargs)
            if table == failing_table:
                monkeypatch.undo()
                raise OSError("storage is away")

        monkeypatch.setattr(FolderTarget, "_write", failing_write)
        return pytest.raises(StreamingQueryException, match="storage is away")

    return inject_failure


def test_registry_counts_each_upload_exactly_once(deliver, target, fail_once_at):
    def make_upload(file_id, content, day, feed="patients"):
        return {
            "file_id": file_id,
            "feed": feed,
            "content": content,
            "received_at": DAYS[day],
        }

    deliver(
        uploads.start_upload_register,
        extract_files=[make_upload(1, "é\n", 1), make_upload(2, "", 1)],
    )
    with fail_once_at(uploads.UPLOAD_REGISTRY.name, after_writing=True):
        deliver(
            uploads.start_upload_register,
            extract_files=[make_upload(5, "é\n", 0), make_upload(3, "é\r\n", 2)],
        )
    deliver(
        uploads.start_upload_register,
        extract_files=[make_upload(4, "é\n", 0), make_upload(6, "", 0, "medicines")],
    )
    assert collect_sorted_rows(uploads.upload_register(target)) == [
        (2, "patients", DAYS[1], 1, 0),
        (3, "patients", DAYS[2], 1, 4),
        (4, "patients", DAYS[0], 3, 3),
        (6, "medicines", DAYS[0], 1, 0),
    ]


def test_rows_are_written_exactly_once_to_both_observation_tables(
    deliver, target, fail_once_at
):
    rows = [{"id": 1, "task": "A|b", "start_time": "2024-Mar-10 02:30:00"}] * 2
    with fail_once_at(TASK_TABLE):
        deliver(observations.start_observation_load, observations=rows)
    assert target.exists(MASTER_TABLE) and not target.exists(TASK_TABLE)
    deliver(observations.start_observation_load, observations=[{}])
    start_time = datetime(2024, 3, 10, 2, 30)
    expected = [(None, None), (1, start_time), (1, start_time)]
    assert (
        collect_sorted_rows(target.read(MASTER_TABLE), "id", "start_time_converted")
        == expected
    )
    assert collect_sorted_rows(target.read(TASK_TABLE), "id", "secondary_task") == [
        (None, None),
        (1, "b"),
        (1, "b"),
    ]


def test_csv_extracts_can_be_streamed(spark, tmp_path, target):
    header = [*(name.upper() for name in MASTER_COLUMNS), "Task", ""]
    for i in (1, 2):
        write_csv(
            tmp_path / "inbox" / f"{i}.csv",
            header,
            [["", i, *[""] * 8, "A|two\nlines", ""]],
        )
    stream_df = Extract(str(tmp_path / "inbox")).read_stream(
        spark, OBSERVATIONS, files_per_batch=1
    )
    observations.start_observation_load(stream_df, target).awaitTermination()
    assert collect_sorted_rows(target.read(TASK_TABLE), "id", "secondary_task") == [
        (1, "two\nlines"),
        (2, "two\nlines"),
    ]


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, tmp_path, target
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = observations.start_observation_load(
        read_file_stream(spark, str(input_dir), OBSERVATIONS), target, "1 second"
    )
    try:
        for i in (1, 2):
            write_tables(tmp_path, observations=[{"id": i}])
            (tmp_path / "observations.parquet").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(target.read(TASK_TABLE), "id") == [(1,), (2,)]


def test_rollup_keeps_latest_record_when_older_record_arrives_late(deliver, target):
    def make_row(patientid, value, day):
        return {
            "patientid": patientid,
            "medicine_indicator_value": value,
            "received_at": DAYS[day],
        }

    start_query = partial(indicators.start_rollup, indicator=MEDICINE)
    deliver(start_query, medicines=[make_row(9, 1, 1), make_row(20, 0, 1)])
    deliver(start_query, medicines=[make_row(5, 1, 2), make_row(None, 1, 0)])
    assert collect_sorted_rows(indicators.live_rollup(MEDICINE).read(target)) == [
        (None, None, 1, 9, DAYS[0], DAYS[2])
    ]


@pytest.mark.parametrize(
    "failing_table", [shifts.DAILY_TOTALS.name, shifts.COUNTED_FORMS.name]
)
def test_corrected_shift_report_updates_daily_totals(
    deliver, target, fail_once_at, failing_table
):
    def make_report(report_id, day, city, turned_away):
        fields = {
            "turned_away": turned_away,
            "shift_report_date": "5/3/2024 9:00:00 PM",
        }
        return {
            "shift_report_id": report_id,
            "received_at": DAYS[day],
            "city": city,
            **fields,
        }

    initial_reports = [
        make_report(1, 1, "North", 4),
        make_report(2, 1, None, 1),
        make_report(None, 1, "North", 9),
    ]
    deliver(shifts.start_daily_totals, shift_reports=initial_reports)
    with fail_once_at(failing_table):
        deliver(
            shifts.start_daily_totals,
            shift_reports=[make_report(1, 2, "South", 3), make_report(2, 2, None, 2)],
        )
    deliver(shifts.start_daily_totals, shift_reports=[make_report(1, 0, "West", 50)])
    report_date = date(2024, 3, 5)
    assert collect_sorted_rows(shifts.DAILY_TOTALS.read(target)) == [
        (None, report_date, 1, 0, 2),
        ("South", report_date, 1, 0, 3),
    ]


def test_late_arriving_row_merges_two_sessions(deliver, target):
    def make_rows(*seconds):
        return [
            {
                "observer": "a",
                "start_time": format_observation_time(second),
                "task_type": "TOPIC",
            }
            for second in seconds
        ]

    def to_datetime(offset_seconds):
        return datetime(2024, 3, 9) + timedelta(seconds=offset_seconds)

    deliver(observations.start_sessions, observations=make_rows(-1800, 1800, 3601))
    assert observations.observer_sessions(target).count() == 3
    deliver(
        observations.start_sessions,
        observations=[
            *make_rows(0),
            {**make_rows(0)[0], "task_type": None},
            {"observer": "a"},
        ],
    )
    expected = [
        ("a", to_datetime(-1800), to_datetime(1800), 4, 3),
        ("a", to_datetime(3601), to_datetime(3601), 1, 1),
    ]
    assert collect_sorted_rows(observations.observer_sessions(target)) == expected


def test_matching_is_independent_of_arrival_order(deliver, target, fail_once_at):
    def make_report(report_id):
        times = {
            "start_time": "30/12/1899 11:30:00 PM",
            "end_time": "30/12/1899 12:30:00 AM",
        }
        return {
            "shift_report_id": report_id,
            "site": "Hub",
            "shift_report_date": "9/3/2024 1:00:00 AM",
            **times,
        }

    def make_observation(observation_id, offset_seconds, location="Hub"):
        return {
            "id": observation_id,
            "location": location,
            "start_time": format_observation_time(offset_seconds),
        }

    deliver(
        matching.start_matching,
        shift_reports=[make_report(1)],
        observations=[make_observation(10, -1800), make_observation(11, 1800)],
    )
    with fail_once_at(matching.MATCHES.name):
        deliver(
            matching.start_matching,
            shift_reports=[make_report(2), make_report(None)],
            observations=[make_observation(12, 1799)],
        )
    duplicate_or_unmatched_rows = [
        make_observation(10, 5),
        make_observation(13, 0, "hub"),
        make_observation(None, 0),
    ]
    deliver(
        matching.start_matching,
        shift_reports=[make_report(1)],
        observations=duplicate_or_unmatched_rows,
    )
    assert collect_sorted_rows(matching.MATCHES.read(target)) == [
        (1, 10),
        (1, 12),
        (2, 10),
        (2, 12),
    ]


def test_matching_scans_only_days_in_current_batch(deliver, monkeypatch):
    def make_observations(*days):
        return [
            {
                "id": day,
                "location": "Hub",
                "start_time": format_observation_time(day * DAY),
            }
            for day in days
        ]

    for days in ([0], [1, 2, 3], [4]):
        deliver(
            matching.start_matching,
            shift_reports=[],
            observations=make_observations(*days),
        )
    join_inputs, original_pairs = [], matching._pairs
    monkeypatch.setattr(
        matching,
        "_pairs",
        lambda starts_df, hours_df: join_inputs.append(starts_df)
        or original_pairs(starts_df, hours_df),
    )
    deliver(
        matching.start_matching, shift_reports=[], observations=make_observations(0, 4)
    )
    assert count_scanned_rows(join_inputs[-1]) == 2


def test_range_predicate_covers_all_values_in_sparse_batch(spark):
    values = [-(2**63), *(i**5 for i in range(-3000, 3000, 7)), 2**63 - 1]
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], "id bigint"
    )
    assert df.filter(batches.build_range_predicate(df, "id")).count() == len(values)
    small_df = create_small_dataframe(spark, [(1,), (2,), (9,)], "id bigint")
    assert (
        batches.build_range_predicate(small_df, "id")
        == "id BETWEEN 1 AND 2 OR id BETWEEN 9 AND 9"
    )
    assert batches.build_range_predicate(small_df.limit(0), "id") == "false"
