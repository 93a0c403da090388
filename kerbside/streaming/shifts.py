"""Daily totals per city, updated incrementally as late and corrected shift forms arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.shifts import with_report_day
from kerbside.operators.versions import get_latest_records
from kerbside.streaming.batches import (
    start_foreach_batch_stream,
    read_table_or_empty,
    build_range_predicate,
)
from kerbside.targets import FolderTarget, MergedTable

_FORM_KEYS = ("shift_report_id",)
_FORM_PRECEDENCE = (
    "received_at",
    "turned_away",
    "patient_conversations",
    "city",
    "shift_report_date",
)
_DAILY_KEYS = ("city", "report_day")
_TOTAL_COLUMNS = ("form_count", "conversations", "total_turned_away")


def _deduplicate_forms(forms: DataFrame) -> DataFrame:
    return get_latest_records(forms, _FORM_KEYS, _FORM_PRECEDENCE)


def _aggregate_daily_totals(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy(*_DAILY_KEYS).agg(
        *(F.sum(column).alias(column) for column in _TOTAL_COLUMNS)
    )
    return totals.filter(" OR ".join(f"{column} <> 0" for column in _TOTAL_COLUMNS))


DAILY_TOTALS = MergedTable("SHIFT_DAILY_TOTALS", _aggregate_daily_totals)
COUNTED_FORMS = MergedTable(
    "SHIFT_COUNTED_FORMS", _deduplicate_forms, sort_by=_FORM_KEYS
)


def start_daily_totals(
    reports: DataFrame, target: FolderTarget, interval: str | None = None
) -> StreamingQuery:
    """Aggregate streamed shift reports into counts of forms, conversations and people turned away per city and filing day.

    A corrected form retracts the previous version's contribution, even if the day or city has changed.
    """
    forms = with_report_day(
        reports.filter("shift_report_id IS NOT NULL").select(
            *_FORM_KEYS, *_FORM_PRECEDENCE
        )
    )
    return start_foreach_batch_stream(
        forms, target, "daily-totals", _update_daily_totals, interval
    )


def _update_daily_totals(target: FolderTarget, forms: DataFrame, batch: int) -> None:
    counted_forms = read_table_or_empty(target, COUNTED_FORMS, like=forms).filter(
        build_range_predicate(forms, *_FORM_KEYS)
    )
    previous_forms = _deduplicate_forms(
        counted_forms.join(
            forms.select(*_FORM_KEYS).distinct(), list(_FORM_KEYS), "left_semi"
        )
    )
    latest_forms = _deduplicate_forms(previous_forms.unionByName(forms))
    # Write the totals first: if the batch is retried, the stored forms must still show the versions to retract.
    DAILY_TOTALS.merge(
        target,
        _compute_signed_deltas(latest_forms, +1).unionByName(
            _compute_signed_deltas(previous_forms, -1)
        ),
        batch,
    )
    COUNTED_FORMS.merge(target, forms, batch)


def _compute_signed_deltas(forms: DataFrame, sign: int) -> DataFrame:
    return forms.filter("report_day IS NOT NULL").selectExpr(
        *_DAILY_KEYS,
        f"{sign}L AS form_count",
        f"{sign}L * coalesce(patient_conversations, 0) AS conversations",
        f"{sign}L * coalesce(turned_away, 0) AS total_turned_away",
    )
