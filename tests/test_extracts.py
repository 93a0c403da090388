"""Tests for reading CSV extracts and staging them as raw tables."""

import os
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbside.operators.columns import NameCollision
from kerbside.plans.staging import read_delivery, stage_extract, stage_uploads
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import OBSERVATIONS
from kerbside.sources.tables import read_table
from tests.support import collect_sorted_rows, write_csv


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_preserves_string_values(spark, tmp_path, line_end):
    notes = [
        " padded ",
        'a "b", c',
        "ends in \\",
        '\\"',
        "one\ntwo\r\nthree\r",
        "#",
        "null",
        "naïve 🙂" * 40_000,
        " ",
    ]
    rows = [(note, i) for i, note in enumerate([*notes, ""])]
    path = write_csv(tmp_path / "o.csv", ["Notes", "ID"], rows, line_end)
    assert collect_sorted_rows(
        Extract(path).read(spark, OBSERVATIONS), "id", "notes"
    ) == list(enumerate([*notes, None]))


@pytest.mark.parametrize("multiline", [True, False])
def test_quotes_and_control_characters_round_trip_in_quoted_fields(
    spark, tmp_path, multiline
):
    # The notes are synthetic test data.
    rng = Random(4)
    notes = [
        "".join(rng.choices('"""\\,\0 a', k=rng.randrange(9))) for _ in range(2000)
    ]
    lines = [
        '{},"{}"'.format(i, note.replace('"', '""')) for i, note in enumerate(notes)
    ]
    (tmp_path / "o.csv").write_text("\n".join(["ID,Notes", *lines]))
    df = Extract(str(tmp_path), multiline=multiline).read(spark, OBSERVATIONS)
    assert collect_sorted_rows(df) == [
        (i, note or None) for i, note in enumerate(notes)
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_spreadsheet_export_with_unnamed_last_column(spark, tmp_path, multiline):
    path = tmp_path / "o.csv"
    path.write_bytes(
        "\ufeffAction,ID,Duration_hhmmss,\r\nDelete,1,00:03:33.757,\r\n,,,\r\n,2,0:1:20.091,".encode()
    )
    df = Extract(str(path), multiline=multiline).read(spark, OBSERVATIONS)
    assert df.dtypes == [
        ("action", "string"),
        ("id", "bigint"),
        ("duration_hhmmss", "string"),
        ("_c3", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (None,) * 4,
        (None, 2, "0:1:20.091", None),
        ("Delete", 1, "00:03:33.757", None),
    ]


def test_undeclared_columns_are_inferred_as_numeric_or_string(spark, tmp_path):
    header = ["ID", "Small", "Large", "Ratio", "Clock", "Day", "", ""]
    path = write_csv(
        tmp_path / "o.csv",
        header,
        [(1, 1, 2**40, 0.5, "00:03:33.757", "2024-01-31", "", "")],
    )
    types = [
        data_type for _, data_type in Extract(path).read(spark, OBSERVATIONS).dtypes
    ]
    assert types == [
        "bigint",
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "string",
    ]
    assert Extract(path, infer_types=True).read(spark, OBSERVATIONS).dtypes[0] == (
        "id",
        "int",
    )


def test_number_like_strings_are_not_inferred_as_numeric(spark, tmp_path):
    rows = [
        ("7d", "3F", "0x1F", " 1", "+1", "1e3", ""),
        ("14d", "2F", "1", "2", "-2", "2", ""),
    ]
    df = Extract(write_csv(tmp_path / "o.csv", list("abcdefg"), rows)).read(spark, {})
    assert [data_type for _, data_type in df.dtypes] == [
        *["string"] * 4,
        "int",
        "double",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        ("14d", "2F", "1", "2", -2, 2, None),
        ("7d", "3F", "0x1F", " 1", 1, 1000, None),
    ]


def test_large_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    notes = {"plain 1%": 'a "b", c', "feed": "one\n7,two", "return": "one\r\n8,two"}
    for (name, note), line_end in zip(notes.items(), ["\r\n", "\n", "\r\n"]):
        write_csv(
            tmp_path / "in" / f"{name}.csv",
            ["ID", "Notes"],
            [(i, note) for i in range(3000)],
            line_end,
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_delivery(spark, "observations", Extract(str(tmp_path / "in")))
        grouped = df.withColumn("task", F.spark_partition_id()).groupBy("notes")
        counts = collect_sorted_rows(
            grouped.agg(F.count("received_at"), F.count_distinct("task") > 1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert counts == [(note, 3000, "\n" not in note) for note in notes.values()]


def test_preserves_whitespace_only_record(spark, tmp_path):
    path = write_csv(tmp_path / "o.csv", ["Notes"], [(" ",), ("a",)])
    assert collect_sorted_rows(Extract(path).read(spark, OBSERVATIONS)) == [
        (" ",),
        ("a",),
    ]


@pytest.mark.parametrize(
    "header",
    [["Start Time", "start-time"], ["Task", "TASK"], ["Task", "Task"], ["_c1", ""]],
)
def test_rejects_colliding_headers(spark, tmp_path, header):
    with pytest.raises(NameCollision):
        Extract(write_csv(tmp_path / "o.csv", header, [("a", "b")])).read(
            spark, OBSERVATIONS
        )


def test_type_mismatch_fails_only_in_strict_mode(spark, tmp_path):
    path = write_csv(tmp_path / "o.csv", ["ID", "Task"], [("n/a", "A")])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Extract(path).read(spark, OBSERVATIONS).collect()
    assert collect_sorted_rows(
        Extract(path, strict=False).read(spark, OBSERVATIONS)
    ) == [(None, "A")]


def test_rejects_files_with_different_column_order(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["Task", "Notes"], [("A", "n")])
    write_csv(tmp_path / "b.csv", ["Notes", "Task"], [("n", "A")])
    with pytest.raises(Exception, match="header does not conform"):
        Extract(str(tmp_path)).read(spark, OBSERVATIONS).collect()


def test_schema_inference_rejects_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["Van"], [("A",)])
    write_csv(tmp_path / "b.csv", ["Van", "Seats"], [("B", 2)] * 50)
    with pytest.raises(Exception, match="do not share one header|CSV header"):
        Extract(str(tmp_path)).read(spark, {}).collect()


def test_rejects_empty_file(spark, tmp_path):
    (tmp_path / "o.csv").write_text("")
    with pytest.raises(ValueError, match="no header line"):
        Extract(str(tmp_path)).read(spark, OBSERVATIONS)


def test_staging_appends_deliveries_with_file_mtime_as_received_at(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    for day in (1, 2):
        path = write_csv(tmp_path / f"{day}.csv", ["ID", ""], [(day, "")])
        os.utime(path, (0, datetime(2024, 1, day, 17, tzinfo=UTC).timestamp()))
        stage_extract(spark, "observations", Extract(path), data_dir)
        stage_uploads(spark, "observations", path, data_dir)
    local_mtimes = [datetime(2024, 1, day, 12) for day in (1, 2)]
    assert collect_sorted_rows(
        read_table(spark, data_dir, "observations"), "id", "received_at"
    ) == [(1, local_mtimes[0]), (2, local_mtimes[1])]
    uploads = collect_sorted_rows(
        read_table(spark, data_dir, "extract_files"),
        "file_name",
        "content",
        "received_at",
    )
    assert uploads == [
        ("1.csv", "ID,\n1,\n", local_mtimes[0]),
        ("2.csv", "ID,\n2,\n", local_mtimes[1]),
    ]


def test_staging_adds_missing_schema_columns(spark, tmp_path):
    path = write_csv(tmp_path / "o.csv", ["Van Colour", "ID"], [("red", 1)])
    stage_extract(spark, "observations", Extract(path, infer_types=True), str(tmp_path))
    assert dict(read_table(spark, str(tmp_path), "observations").dtypes) == {
        **OBSERVATIONS,
        "van_colour": "string",
    }


def test_skips_already_staged_uploads(spark, tmp_path):
    for file_number in (1, 2):
        write_csv(tmp_path / "inbox" / f"{file_number}.csv", ["ID"], [(file_number,)])
        stage_uploads(spark, "observations", str(tmp_path / "inbox"), str(tmp_path))
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "extract_files"), "file_name"
    ) == [("1.csv",), ("2.csv",)]
