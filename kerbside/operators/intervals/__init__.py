"""Merge time intervals and measure their overlaps without pairwise joins.

An interval is a row with a non-null key and ``start_at`` and ``end_at`` in whole seconds. The operators partition by
key and day, and propagate only daily summaries across a key's days. A hot key, such as a shared login or a main site,
is therefore split into one group per day.
"""

from kerbside.operators.intervals.occupancy import concurrency, coverage
from kerbside.operators.intervals.overlaps import overlap_totals, range_aggregates
from kerbside.operators.intervals.periods import with_periods
from kerbside.operators.intervals.runs import label_runs, merge_sessions

__all__ = [
    "concurrency",
    "coverage",
    "label_runs",
    "merge_sessions",
    "overlap_totals",
    "range_aggregates",
    "with_periods",
]
