"""Tests for column expressions."""

import csv
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbside.functions import csv_text, names, numbers, tasks, times
from kerbside.sources.tables import create_small_dataframe


def evaluate(spark, texts, expression):
    df = create_small_dataframe(spark, enumerate(texts), "at int, text string")
    return [value for _, value in sorted(df.select("at", expression).collect())]


def assert_evaluates_to(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, cases, expression))) == cases


HEADERS = {
    "Task Type": "task_type",
    "OrigStartTime": "origstarttime",
    "A / B": "a___b",
    "MEAS_Temp °C": "meas_temp__c",
    "ID 🙂": "id__",
    "İ\N{KELVIN SIGN}": "i_k",
}


def test_header_normalization_matches_in_python_and_spark(spark):
    assert {header: names.normalize_name(header, 0) for header in HEADERS} == HEADERS
    assert_evaluates_to(spark, names.normalize_name_expr("text"), HEADERS)


def test_normalize_name_is_idempotent():
    for name in [*HEADERS.values(), names.normalize_name("", 17)]:
        assert names.normalize_name(name, 3) == name


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert_evaluates_to(
            spark, names.normalize_name_expr("text"), {"ID °C": "id__c"}
        )
        assert_evaluates_to(
            spark, names.normalize_match_key("text"), {"ÉMILE\t I": "émilei"}
        )
    finally:
        locale.setDefault(original_locale)


def test_escapes_special_characters_in_sql_literals_and_identifiers(spark):
    text = "it's a\\b `c`.d"
    result_df = spark.range(1).selectExpr(
        f"{names.text_literal(text)} AS {names.quoted(text)}"
    )
    assert result_df.first().asDict() == {text: text}


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Australia/Sydney", "Asia/Kolkata"]
)
def test_datetime_parsing_is_independent_of_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    cases = {
        "8/3/2020 2:30:00 AM": datetime(2020, 3, 8, 2, 30),
        "1/11/2020 1:30:00 am": datetime(2020, 11, 1, 1, 30),
        "06/10/2019 02:30:00 AM": datetime(2019, 10, 6, 2, 30),
        "5/3/2020 12:00:00 AM": datetime(2020, 3, 5),
        "5/3/2020 12:00:00 PM": datetime(2020, 3, 5, 12),
    }
    assert_evaluates_to(
        session, times.parse_timestamp("text", times.REPORT_TIME), cases
    )
    assert_evaluates_to(
        session,
        times.parse_date("text", times.REPORT_TIME),
        {"31/12/1969 11:59:59 PM": date(1969, 12, 31)},
    )


@pytest.mark.parametrize(
    "layout, texts",
    [
        (
            times.REPORT_TIME,
            [
                "31/2/2020 1:00:00 AM",
                "1/2/2020 0:10:00 AM",
                "1/2/2020 1:00:00 AM\n",
                "1/2/20 1:00:00 AM",
            ],
        ),
        (
            times.CLOCK_TIME,
            [
                "31/12/1899 6:00:00 PM",
                "30/12/1899 13:00:00 PM",
                "30/12/1899 6:00:00 PM approx",
            ],
        ),
        (
            times.OBSERVATION_TIME,
            [
                "2023-Feb-29 10:00:00",
                " 2024-Feb-07 18:03:09",
                "+999999999-Feb-07 18:03:09",
            ],
        ),
    ],
)
def test_invalid_timestamp_parses_to_null(spark, layout, texts):
    assert_evaluates_to(
        spark,
        times.parse_timestamp("text", layout),
        dict.fromkeys([*texts, "", "junk", None]),
    )


def test_clock_time_parses_to_unix_epoch_date(spark):
    cases = {"30/12/1899 6:15:00 pm": datetime(1970, 1, 1, 18, 15)}
    assert_evaluates_to(spark, times.parse_timestamp("text", times.CLOCK_TIME), cases)


def test_splits_task_path_into_primary_and_secondary(spark):
    cases = {
        "A|B": ["A", "B"],
        "A": ["A", None],
        "A|": ["A", ""],
        "|B": ["", "B"],
        "A|B|C": ["A", "B"],
        None: [None, None],
    }
    assert_evaluates_to(
        spark, F.array(tasks.primary_task("text"), tasks.secondary_task("text")), cases
    )


def test_parses_duration_to_seconds(spark):
    cases = {
        "00:04:07.5": 247.5,
        "0:4:7": 247,
        "27:00:00": 97200,
        "4:07": None,
        "0:0:1.": None,
        "-1:0:0": None,
    }
    assert_evaluates_to(spark, numbers.parse_duration_seconds("text"), cases)


def test_field_parsing_matches_stdlib_csv_reader(spark):
    rng = Random(3)

    def generate_field():
        text = "".join(rng.choices('a ,"$\\🙂', k=rng.randrange(4)))
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(2, 5))) for _ in range(500)
    ]
    assert evaluate(spark, lines, csv_text.cells(F.col("text"))) == list(
        csv.reader(lines, strict=True)
    )


def test_lines_with_invalid_quoting_parse_to_null(spark):
    # These lines are intentionally malformed.
    assert_evaluates_to(
        spark,
        csv_text.cells(F.col("text")),
        dict.fromkeys(['a"b,c', '"open,c', '"a"b', 'a, "b"', '"a""']),
    )


def test_parses_long_lines_without_truncation(spark):
    long_field = 'x,"' * 200_000
    [fields] = evaluate(
        spark,
        ['"' + long_field.replace('"', '""') + '"' + ",y" * 100_000],
        csv_text.cells(F.col("text")),
    )
    assert fields == [long_field] + ["y"] * 100_000


def test_header_is_first_non_empty_line(spark):
    cases = {
        "\ufeff\r\n\na,b\r\n1,2": "a,b",
        "a": "a",
        "\ufeff": "",
        "\n\n": "",
        "": "",
    }
    assert_evaluates_to(spark, csv_text.header_line("text"), cases)


def test_infers_field_types(spark):
    cases = {
        "-2147483648": 0,
        "+007": 0,
        "2147483648": 1,
        "9223372036854775808": 2,
        "1e-5": 2,
        "1.": 3,
        "0:4:7": 3,
        "": None,
    }
    assert_evaluates_to(spark, csv_text.cell_type_rank(F.col("text")), cases)


def test_epoch_seconds_round_trip_including_dst_gap(spark):
    dst_gap_seconds = int(
        (datetime(2024, 3, 10, 2, 30) - datetime(1970, 1, 1)).total_seconds()
    )
    seconds = [-62_135_596_800, -1, dst_gap_seconds, 253_402_300_799]
    timestamps_df = create_small_dataframe(spark, zip(seconds), "at bigint").select(
        times.as_timestamp("at").alias("time")
    )
    assert [
        value for (value,) in timestamps_df.select(times.as_seconds("time")).collect()
    ] == seconds
