"""Expressions for cleaning and parsing numeric measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.names import quoted

# Placeholder values that forms use for an unknown count.
_SENTINEL_VALUES = (-1, 999)


def finite(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    return F.expr(f"if(abs({value}) < double('inf'), {value}, null)")


def clean_count(name: str) -> Column:
    """Replace sentinel values in a count column with null."""
    value = quoted(name)
    return F.expr(f"if({value} IN {_SENTINEL_VALUES}, null, {value})")


def clean_duration(name: str) -> Column:
    """Replace negative or non-finite durations with null."""
    value = quoted(name)
    return F.expr(f"if({value} >= 0 AND {value} < double('inf'), {value}, null)")


def parse_duration_seconds(name: str) -> Column:
    """Parse a duration like ``0:4:7.310`` or ``27:04:07`` to seconds, or null if invalid. Components are unbounded."""
    text = F.col(quoted(name))
    hours = F.substring_index(text, ":", 1).cast("double")
    minutes = F.substring_index(F.substring_index(text, ":", 2), ":", -1).cast("double")
    seconds = F.substring_index(text, ":", -1).cast("double")
    return F.when(
        text.rlike(r"\A[0-9]+:[0-9]+:[0-9]+(\.[0-9]+)?\z"),
        hours * 3600 + minutes * 60 + seconds,
    )
