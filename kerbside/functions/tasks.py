"""Parsing of task paths such as ``Daily Living|Meals``. Levels preserve case and whitespace, and may be empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_task_path(task: Column | str) -> Column:
    """Split a task path into an array of levels."""
    return F.split(task, r"\|")


def primary_task(task: Column | str) -> Column:
    """Return the first level of a task path."""
    return F.substring_index(task, "|", 1)


def secondary_task(task: Column | str) -> Column:
    """Return the second level of a task path, or null if it has only one level."""
    return F.get(split_task_path(task), 1)
