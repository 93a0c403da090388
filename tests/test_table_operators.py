"""Tests for the DataFrame operators used to build table loads."""

from datetime import datetime

import pytest

from kerbside.operators import families, shifts
from kerbside.operators.columns import NameCollision, normalize_columns, select_headers
from kerbside.operators.indicators import rollup
from kerbside.operators.observations import filter_valid_times
from kerbside.operators.versions import get_latest_records
from kerbside.reports.indicators import diagnosis_rollup
from kerbside.reports.shifts import shift_times, turned_away_hotspots
from kerbside.sources.layouts import DIAGNOSIS, PATIENT_KEYS
from kerbside.sources.tables import read_table, create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows

SHIFT_COLUMNS = "shift_report_id bigint, shift_report_date string, start_time string, end_time string"


def make_df_with_columns(spark, *names):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


def test_normalize_columns_raises_on_name_collision(spark):
    with pytest.raises(NameCollision, match="'a b' gives a_b, 'a-b' gives a_b"):
        normalize_columns(make_df_with_columns(spark, "a b", "c", "a-b"))


def test_headers_are_selected_before_normalization(spark):
    selected_df = select_headers(
        make_df_with_columns(spark, "a b", "a-b", "No. `1`"), ["no. `1`", "a-b"]
    )
    assert selected_df.first().asDict() == {"no___1_": 2, "a_b": 1}


def test_select_headers_raises_on_missing_header(spark):
    with pytest.raises(ValueError, match="no header 'a_b'"):
        select_headers(make_df_with_columns(spark, "a b"), ["a_b"])


def test_select_family_splits_non_key_columns_by_prefix(spark):
    wide_df = make_df_with_columns(
        spark, *PATIENT_KEYS, "gender", "diag_a", "med_a", "meas_a", "medx", "diag"
    )
    family_columns = {
        family: families.select_family(wide_df, family).columns
        for family in families.FAMILY_TABLES.values()
    }
    non_key_columns = {
        None: ["gender", "medx", "diag"],
        "diag": ["diag_a"],
        "med": ["med_a"],
        "meas": ["meas_a"],
        "imm": [],
        "mbs": [],
    }
    assert family_columns == {
        family: [*PATIENT_KEYS, *columns] for family, columns in non_key_columns.items()
    }


def test_find_sparse_metrics_ignores_non_metric_columns():
    populated_counts = {
        "patientid": 0,
        "gender": 0,
        "diag_a": 1,
        "diag_b": 2,
        "imm_a": 0,
    }
    assert families.find_sparse_metrics(populated_counts) == ["diag_a", "imm_a"]


def test_rollup_keeps_null_keys_and_drops_zero_or_null_indicators(spark):
    rows = [(1, "x", 1, 10), (1, "x", 1, 12), (1, "x", 0, 13), (1, "x", None, 14)]
    rows += [(None, "x", 1, 5), (None, "x", 1, None)]
    schema = "patientlinkid bigint, diagnosis_indicator_name string, diagnosis_indicator_value int, patientid bigint"
    assert collect_sorted_rows(
        rollup(create_small_dataframe(spark, rows, schema), DIAGNOSIS)
    ) == [(None, "x", 1, 5), (1, "x", 1, 12)]


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, "old"), (1, 2, None), (1, None, "undated")],
        "key int, version int, text string",
    )
    assert collect_sorted_rows(get_latest_records(df, ["key"], ["version"])) == [
        (1, 2, None)
    ]


@pytest.mark.parametrize(
    "filed, start, end, expected",
    [
        (
            "5/3/2020 8:15:00 PM",
            "6:00:00 PM",
            "8:30:00 PM",
            (datetime(2020, 3, 5, 18), datetime(2020, 3, 4, 20, 30)),
        ),
        (
            "6/10/2019 1:15:00 AM",
            "6:00:00 PM",
            "12:30:00 AM",
            (datetime(2019, 10, 5, 18), datetime(2019, 10, 6, 0, 30)),
        ),
        ("6/10/2019 6:00:00 PM", "6:00:00 PM", "", (datetime(2019, 10, 6, 18), None)),
        (
            "6/10/2019 12:00:00 AM",
            "6:00:00 pm",
            "8:00:00 PM",
            (datetime(2019, 10, 5, 18), datetime(2019, 10, 5, 20)),
        ),
    ],
    ids=[
        "filed before the end",
        "across midnight",
        "filed at the start",
        "filed at midnight",
    ],
)
def test_shift_timestamps_are_derived_from_report_date(
    spark, filed, start, end, expected
):
    report_df = create_small_dataframe(
        spark, [(1, filed, f"30/12/1899 {start}", f"30/12/1899 {end}")], SHIFT_COLUMNS
    )
    assert collect_sorted_rows(
        shifts.with_converted_times(report_df), *shifts.CONVERTED_TIMES
    ) == [expected]


def test_shift_measures_joins_all_version_pairs_per_report(spark):
    versions = [
        (7, "6/10/2019 11:00:00 PM", f"30/12/1899 6:{n // 60:02}:{n % 60:02} PM", None)
        for n in range(150)
    ]
    reports_df = create_small_dataframe(
        spark,
        [*versions, (8, None, None, None), (None, None, None, None)],
        SHIFT_COLUMNS,
    )
    measures_df = shifts.shift_measures(reports_df)
    assert measures_df.count() == measures_df.distinct().count() == 150 * 150 + 1


def test_shift_times_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(shift_times(spark, sample_dir))


def test_rollup_pushes_down_filter_and_shuffles_once(spark, sample_dir):
    plan = get_physical_plan(diagnosis_rollup(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "Not(EqualTo(diagnosis_indicator_value,0))" in plan
    assert "received_at" not in plan


def test_filter_on_parsed_timestamps_does_not_reparse(spark, sample_dir):
    filtered_df = filter_valid_times(
        read_table(spark, sample_dir, "observations")
    ).filter("end_at > start_at")
    assert get_physical_plan(filtered_df).count("gettimestamp") == 2


def test_hotspots_apply_partial_top_n_before_shuffle(spark, sample_dir):
    assert "row_number(), 3, Partial" in get_physical_plan(
        turned_away_hotspots(spark, sample_dir)
    )
