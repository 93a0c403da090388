"""Small raw tables full of edge cases: nulls, ties, duplicates, extreme values and malformed text.

All data is synthetic, and the text is malformed on purpose.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from kerbside.sources.layouts import (
    INDICATORS,
    OBSERVATIONS,
    PATIENTS,
    SHIFT_REPORTS,
    Indicator,
    Layout,
)
from tests.support import format_observation_time

HOUR = 3600
DAY = 24 * HOUR

TEXTS = [
    "a",
    "A",
    "a ",
    " ",
    "",
    "b,c",
    'say "b"',
    "back\\",
    "two\nlines",
    "#",
    "é",
    "～",
    "🙂",
    "null",
    None,
]
VALUES = {
    "string": TEXTS,
    "int": [0, 0, 0, 1, 1, 2, 3, 7, -1, -6, 999, 2**31 - 1, -(2**31), None, None],
    "bigint": [*range(1, 40), -5, 0, 2**63 - 1, -(2**63), None, None],
    "double": [
        0.5,
        1.75,
        1.75,
        -3.25,
        80.1,
        80.11,
        1e6,
        math.nan,
        math.inf,
        -math.inf,
        None,
        None,
    ],
    "timestamp_ntz": [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 10, 6, 2, 30),
        datetime(2025, 2, 1),
    ],
}

BAD_QUARTERS = ["2023-q4", "Q4 2023", "2023-Q5", "2023-Q1\n", "", None]
QUARTERS = ["2023-Q1", "2023-Q2", "2023-Q4", "2024-Q1", "2024-Q3", *BAD_QUARTERS]
NAMES = [
    "Anxiety",
    "ANXIETY ",
    "Drug-Abuse",
    "Chronic Disease",
    "Pain, Lower",
    "a|b",
    "🙂",
    "～",
    "",
    None,
]
SITES = ["Hub", "Hub", "Hub", "hub", "Yard, East", "", None]
TASKS = ["A|x", "A|y", "B|x", "B", "A|", "|x", "", "A|x|deep", " A|x", "|", None]
BAD_REPORT_TIMES = [
    None,
    "",
    "junk",
    "31/2/2024 1:00:00 AM",
    "9/3/2024 0:30:00 AM",
    "9/3/2024 13:00:00 PM",
]
BAD_CLOCK_TIMES = [
    None,
    "",
    "31/12/1899 6:00:00 PM",
    "30/12/1899 6:00:00 PM ",
    "30/12/1899 6:60:00 PM",
    "6:00:00 PM",
]
BAD_OBSERVATION_TIMES = [
    None,
    "",
    "2024-Feb-30 10:00:00",
    "2024-Mar-09 24:00:00",
    "2024-March-09 10:00:00",
    "2024-03-09",
]
EDGE_CASE_DURATIONS = ["1:2", "0:0:1.", "9" * 30 + ":0:0", None]

HEADERS = {
    "observations": [
        "Action",
        "ID",
        "id",
        "Start Time",
        "Hour of Day",
        "Duration_sec",
        '"Task"',
        "Notes",
        "",
        "_c1",
    ],
    "patients": [
        "PatientID",
        "QuarterName",
        "Age",
        "DIAG_X",
        "MEAS_Temp °C",
        '"med_a,""b"""',
        "medx",
        "🙂",
        "",
        "AGE",
    ],
}
CELLS = [
    "1",
    "-7",
    "+3",
    "007",
    "2147483648",
    "9223372036854775808",
    "1.5",
    "1e5",
    "1.",
    " 1",
    "n/a",
    "",
    "",
    '""',
]
QUOTED_CELLS = ['"12"', '"a,b"', '"say ""b"""', '""""', "00:04:07.310", "x\ry"]
MISQUOTED_CELLS = ['a"b', '"open', '"a"b', ' "a"']


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all seven raw tables deterministically from ``seed``."""
    rng = Random(seed)
    tables = {
        "patients": [_make_patient(rng) for _ in range(150)],
        **{
            indicator.feed: [_make_indicator(rng, indicator) for _ in range(400)]
            for indicator in INDICATORS
        },
        "shift_reports": [_make_shift_report(rng) for _ in range(150)],
        "observations": [_make_observation(rng) for _ in range(600)],
    }
    for rows in tables.values():
        rows += [{}, *rng.choices(rows, k=20)]
    files = [_make_upload(rng) for _ in range(120)]
    files += [
        {**file, "received_at": rng.choice(VALUES["timestamp_ntz"])}
        for file in rng.choices(files, k=20)
    ]
    return {
        **tables,
        "extract_files": [{**file, "file_id": 500 - i} for i, file in enumerate(files)],
    }


def _make_random_row(rng: Random, layout: Layout) -> dict:
    return {name: rng.choice(VALUES[data_type]) for name, data_type in layout.items()}


def _maybe_replace(rng: Random, value, replacements: list):
    return value if rng.random() < 0.9 else rng.choice(replacements)


def _make_patient(rng: Random) -> dict:
    return {
        **_make_random_row(rng, PATIENTS),
        "patientid": _maybe_replace(rng, rng.randrange(300), VALUES["bigint"][-6:]),
        "quartername": rng.choice(QUARTERS),
        "activestatus": rng.choice(["Active", "Active", "active", None]),
        "smokingstatus": rng.choice(["Never", None]),
        "meas_bmi": rng.choice([0.1, None]),
        "meas_hba1c": rng.choice([math.nan, None]),
        "diag_scurvyind": None,
    }


def _make_indicator(rng: Random, indicator: Indicator) -> dict:
    return {
        **_make_random_row(rng, indicator.layout),
        indicator.name_column: rng.choice(NAMES),
    }


def _format_clock_time(timestamp: datetime) -> str:
    return f"{timestamp.hour % 12 or 12}:{timestamp:%M:%S} {'AM' if timestamp.hour < 12 else 'pm'}"


def _pick_random_second(rng: Random) -> int:
    """Return a random offset in seconds within three days around a DST transition, usually on or near the hour."""
    return rng.randrange(72) * HOUR + rng.choice(
        [0, 0, 0, 0, 1, -1, 300, 301, 1800, 1801]
    )


def _make_shift_report(rng: Random) -> dict:
    start = datetime(2024, 3, 9) + timedelta(
        seconds=_pick_random_second(rng), days=rng.choice([0, 0, 0, -40, 25, 90])
    )
    end = start + timedelta(
        seconds=rng.choice([0, 1, 299, 1000, HOUR, 4 * HOUR, DAY - 1])
    )
    filed_at = end + timedelta(seconds=rng.choice([0, 0, 0, 600, -600, DAY]))
    filed_text = f"{filed_at.day}/{filed_at.month}/{filed_at.year} {_format_clock_time(filed_at)}"
    return {
        **_make_random_row(rng, SHIFT_REPORTS),
        "shift_report_date": _maybe_replace(rng, filed_text, BAD_REPORT_TIMES),
        "start_time": _maybe_replace(
            rng, f"30/12/1899 {_format_clock_time(start)}", BAD_CLOCK_TIMES
        ),
        "end_time": _maybe_replace(
            rng, f"30/12/1899 {_format_clock_time(end)}", BAD_CLOCK_TIMES
        ),
        "city": rng.choice(["North", "North", "NORTH", "", None]),
        "site": rng.choice(SITES),
        "referrals": 4,
        "allied_health": None,
    }


def _make_observation(rng: Random) -> dict:
    start = _pick_random_second(rng)
    duration = _maybe_replace(
        rng,
        rng.choice([0, 1, 300, 300, 1500, HOUR, HOUR]),
        [-1, -300, 2 * HOUR, 6 * HOUR],
    )
    if rng.random() < 0.01:
        duration = rng.choice([DAY, 2 * DAY + 5])
    return {
        **_make_random_row(rng, OBSERVATIONS),
        "id": _maybe_replace(rng, rng.randrange(250), VALUES["bigint"][-6:]),
        "action": _maybe_replace(rng, None, ["Delete", "Delete", "delete", ""]),
        "start_time": _maybe_replace(
            rng,
            rng.choice([str, str.upper])(format_observation_time(start)),
            BAD_OBSERVATION_TIMES,
        ),
        "end_time": _maybe_replace(
            rng, format_observation_time(start + duration), BAD_OBSERVATION_TIMES
        ),
        "hour_of_day": _maybe_replace(rng, start // HOUR % 24, VALUES["int"]),
        "duration_sec": _maybe_replace(
            rng, duration + rng.choice([0, 2, 2.5]), VALUES["double"]
        ),
        "duration_hhmmss": _maybe_replace(
            rng, f"0:{duration // 60}:{duration % 60}.000", EDGE_CASE_DURATIONS
        ),
        "observer": rng.choice(
            ["shared", "shared", "shared", "Shared", "solo", "", None]
        ),
        "observed": rng.choice(
            [
                "Van Doctor",
                "van doctor",
                " VAN\tDOCTOR\n",
                "Émile",
                "ÉMILE",
                " ",
                "",
                None,
            ]
        ),
        "location": rng.choice([*SITES, *[None] * 8]),
        "task_type": rng.choice(
            ["TOPIC", "TOPIC", "TOPIC", "STOPWATCH", "STOPWATCH", "MEMO", "topic", None]
        ),
        "task": rng.choice(TASKS),
        "origstarttime": rng.choice([None, "edited"]),
    }


def _make_upload(rng: Random) -> dict:
    feed = rng.choice(list(HEADERS))
    header = rng.sample(HEADERS[feed], rng.randint(1, 7))
    if rng.random() < 0.08:
        header[-1] = rng.choice(MISQUOTED_CELLS)
    column_values = [rng.sample(CELLS + QUOTED_CELLS, 2) for _ in header]
    lines = [""] * rng.choice([0, 0, 2]) + [",".join(header)]
    for _ in range(rng.choice([0, 1, 6])):
        valid_line = ",".join(map(rng.choice, column_values))
        malformed_lines = [
            "",
            valid_line + ",",
            valid_line[:-2],
            rng.choice(MISQUOTED_CELLS) + valid_line,
            "," * (len(header) - 1),
            " ",
        ]
        lines.append(valid_line if rng.random() < 0.7 else rng.choice(malformed_lines))
    line_end = rng.choice(["\n", "\r\n"])
    content = (
        rng.choice(["", "\ufeff"]) + line_end.join(lines) + rng.choice(["", line_end])
    )
    return {
        "feed": feed,
        "file_name": "upload.csv",
        "content": _maybe_replace(
            rng, content, ["", "\ufeff", "\n\r\n", "\r", "\ufeff\ufeffID\n1"]
        ),
        "received_at": rng.choice(VALUES["timestamp_ntz"]),
    }
