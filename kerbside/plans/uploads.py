"""Loads from uploaded CSV files with schema drift: column order, spelling and count vary between files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.csv_text import cast_cell
from kerbside.functions.names import quoted
from kerbside.operators import uploads
from kerbside.operators.columns import union_all
from kerbside.operators.families import FAMILY_TABLES, select_family
from kerbside.plans.loads import mark_tables_incomplete
from kerbside.sources.layouts import OBSERVATIONS, PATIENT_KEYS, Layout
from kerbside.sources.tables import read_table, create_small_dataframe
from kerbside.targets import Target, scratch_target
from kerbside.workspace import materialize

UNSOUND_OBSERVATION_LINES = "UNSOUND_OBSERVATION_LINES"
UNSOUND_PATIENT_LINES = "UNSOUND_PATIENT_LINES"
REFUSED_PATIENT_FILES = "REFUSED_PATIENT_FILES"

_SCANNED_COLUMNS = (
    "id",
    "action",
    "start_time",
    "end_time",
    "hour_of_day",
    "duration_sec",
    "duration_hhmmss",
    "observer",
    "location",
    "task",
    "notes",
)


def parse_typed_records(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the well-formed lines of files with a header into ``file_id`` and the typed columns of ``layout``."""
    raw_df = uploads.records(files_df, ["file_id"], list(layout))
    cast_columns = {
        name: cast_cell(F.col(name), data_type)
        for name, data_type in layout.items()
        if data_type != "string"
    }
    return raw_df.withColumns(cast_columns)


def csv_scan_typed(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Parse all uploaded observation files into typed records. Malformed lines are quarantined in ``target``."""
    target = target or scratch_target(spark, "observation-uploads")
    files_df = uploads.with_header(
        read_table(spark, data_dir, "extract_files").filter("feed = 'observations'")
    )
    target.overwrite(UNSOUND_OBSERVATION_LINES, uploads.find_malformed_lines(files_df))
    return parse_typed_records(
        files_df, {name: OBSERVATIONS[name] for name in _SCANNED_COLUMNS}
    )


def load_patient_uploads(files_df: DataFrame, target: Target) -> list[str]:
    """Overwrite the six patient tables with the union of the files' columns, as strings.

    Files are deduplicated by content. Files with an invalid header and malformed lines are quarantined. Returns the
    names of the tables that have columns in the accepted files; the others are left empty with only the key columns.
    """
    deduplicated_df = materialize(
        files_df.groupBy("content").agg(F.min("file_id").alias("file_id")),
        "distinct-uploads",
    )
    validated_df = uploads.with_header_error(uploads.with_header(deduplicated_df))
    accepted_df = validated_df.filter("header_flaw IS NULL")
    rejected_df = validated_df.filter("header_flaw IS NOT NULL").selectExpr(
        "file_id", "header_line", "header_flaw AS reason"
    )
    tables = _build_family_tables(accepted_df)
    quarantine_tables = {
        REFUSED_PATIENT_FILES: rejected_df,
        UNSOUND_PATIENT_LINES: uploads.find_malformed_lines(accepted_df),
    }
    empty_df = create_small_dataframe(
        target.spark, [], ", ".join(f"{key} string" for key in PATIENT_KEYS)
    )
    mark_tables_incomplete(target, FAMILY_TABLES)
    target.overwrite_all(
        dict.fromkeys(FAMILY_TABLES, empty_df) | tables | quarantine_tables
    )
    return list(tables)


def _build_family_tables(files_df: DataFrame) -> dict[str, DataFrame]:
    column_names = _collect_column_names(files_df)
    if not column_names:
        return {}
    wide_df = materialize(
        uploads.records(files_df, [], column_names), "patient-records"
    )
    family_dfs = {
        table: select_family(wide_df, family) for table, family in FAMILY_TABLES.items()
    }
    return {table: df for table, df in family_dfs.items() if df.columns}


def _collect_column_names(files_df: DataFrame) -> list[str]:
    """Return the distinct column names across all files, ordered by average header position."""
    columns_df = files_df.selectExpr("posexplode(names) AS (at, name)").filter(
        "name <> ''"
    )
    return [
        row.name
        for row in columns_df.groupBy("name")
        .agg(F.avg("at").alias("at"))
        .orderBy("at", "name")
        .collect()
    ]


def load_drifting_patient_files(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Load all uploaded patient files into the six patient tables and return each column's non-null count."""
    target = target or scratch_target(spark, "patient-uploads")
    loaded_tables = load_patient_uploads(
        read_table(spark, data_dir, "extract_files").filter("feed = 'patients'"), target
    )
    if not loaded_tables:
        return create_small_dataframe(
            spark,
            [],
            "table_name string, column_name string, row_count bigint, non_null bigint",
        )
    return _count_non_null_cells(
        spark, {table: target.read(table) for table in loaded_tables}
    )


def _count_non_null_cells(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Count non-nulls by column position. One aggregate per column would make planning quadratic in column count."""
    cell_dfs, column_metadata = [], []
    for table, df in tables.items():
        not_null_sql = ", ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns)
        cell_dfs.append(
            df.selectExpr(
                f"'{table}' AS table_name",
                f"posexplode(array({not_null_sql})) AS (at, filled)",
            )
        )
        column_metadata += [
            (table, position, name) for position, name in enumerate(df.columns)
        ]
    group_keys = ["table_name", "at"]
    counts_df = (
        union_all(cell_dfs)
        .groupBy(group_keys)
        .agg(F.expr("count(*) row_count"), F.expr("count_if(filled) non_null"))
    )
    columns_df = create_small_dataframe(
        spark, column_metadata, "table_name string, at int, column_name string"
    )
    return columns_df.join(counts_df, group_keys, "left").drop("at").fillna(0)
