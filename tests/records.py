"""Synthetic shift and conversation records for building test tables whose results can be verified by hand."""

from datetime import datetime

from tests.support import format_observation_time

LATER_RECEIVED_AT = datetime(2024, 6, 1)

SHIFT = {
    "shift_report_id": 1,
    "shift_report_date": "9/3/2024 3:00:00 AM",
    "start_time": "30/12/1899 12:00:00 AM",
    "end_time": "30/12/1899 2:00:00 AM",
    "city": "North",
    "site": "Hub",
}


def talk(record_id, start, duration, task, **overrides):
    times = {
        "start_time": format_observation_time(start),
        "end_time": format_observation_time(start + duration),
    }
    return {
        "id": record_id,
        "observer": "a",
        "task_type": "TOPIC",
        "task": task,
        **times,
        **overrides,
    }
