"""Split the wide patient extract into tables by column prefix. Columns are assigned by name only."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.names import quoted
from kerbside.operators.columns import unpivot_columns
from kerbside.sources.layouts import METRIC_FAMILIES, PATIENT_KEYS

PATIENT_TABLE = "PATIENT_MASTER"

# Maps the six patient tables, in write order, to their metric family (None for the master table).
FAMILY_TABLES: Mapping[str, str | None] = {
    PATIENT_TABLE: None,
    **{f"PATIENT_{family.upper()}_METRICS": family for family in METRIC_FAMILIES},
}

MIN_METRIC_VALUES = 2


def get_metric_family(column: str) -> str | None:
    """Return a column's metric family, if any. The prefix must end in an underscore, so ``medicalcard`` has none."""
    prefix, separator, _ = column.partition("_")
    return prefix if separator and prefix in METRIC_FAMILIES else None


def get_family_columns(columns: Iterable[str], family: str) -> list[str]:
    """Return the columns that belong to a metric family, in input order."""
    return [column for column in columns if get_metric_family(column) == family]


def select_family(patients: DataFrame, family: str | None) -> DataFrame:
    """Select the keys and the columns of ``family`` (the master columns if ``None``), in input order."""
    selected = [
        column
        for column in patients.columns
        if column in PATIENT_KEYS or get_metric_family(column) == family
    ]
    return patients.selectExpr(*map(quoted, selected))


def unpivot_metrics(patients: DataFrame) -> DataFrame:
    """Unpivot non-null metrics into rows with the keys, ``family``, ``metric`` and ``metric_value`` as a double."""
    metrics = [column for column in patients.columns if get_metric_family(column)]
    numeric_df = patients.selectExpr(
        *PATIENT_KEYS, *(f"double({name}) AS {name}" for name in map(quoted, metrics))
    )
    return (
        unpivot_columns(numeric_df, PATIENT_KEYS, metrics, "metric", "metric_value")
        .filter("metric_value IS NOT NULL")
        .select(
            *PATIENT_KEYS,
            F.substring_index("metric", "_", 1).alias("family"),
            "metric",
            "metric_value",
        )
    )


def find_sparse_metrics(
    non_null_counts: Mapping[str, int], min_values: int = MIN_METRIC_VALUES
) -> list[str]:
    """Return the metric columns with fewer than ``min_values`` non-null values."""
    return [
        column
        for column, count in non_null_counts.items()
        if get_metric_family(column) and count < min_values
    ]
