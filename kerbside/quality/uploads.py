"""Pre-load validation of uploaded CSV files: headers, column types and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.csv_text import CELL_TYPES, cell_type_rank
from kerbside.operators import uploads
from kerbside.operators.columns import compute_once
from kerbside.sources.tables import read_table
from kerbside.targets import Target, scratch_target
from kerbside.workspace import materialize

LINE_QUARANTINE = "UPLOAD_QUARANTINE"
VERDICTS_TABLE = "UPLOAD_VERDICTS"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_files")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column name for each header cell and flag name collisions within a file.

    Files with colliding names are rejected at load time. Files without a readable header are excluded here.
    """
    headers = uploads.with_header(_files(spark, data_dir)).withColumn(
        "names",
        F.expr("transform(names, (name, at) -> if(name = '', concat('_c', at), name))"),
    )
    columns = uploads.with_duplicate_names(headers).selectExpr(
        "file_id",
        "repeated_names",
        "posexplode(arrays_zip(header, names)) AS (column_position, cell)",
    )
    return columns.selectExpr(
        "file_id",
        "column_position",
        "cell.header AS raw_name",
        "cell.names AS column_name",
        "array_contains(repeated_names, cell.names) AS collides",
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, number of spellings, and first and last seen times per feed and column.

    This reveals schema drift in a source system before it breaks a load.
    """
    files = uploads.with_header_line(_files(spark, data_dir))
    # Many files share a header line, so group first to parse each distinct header only once.
    layouts = files.groupBy("feed", "header_line").agg(
        F.count("*").alias("files"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    layouts = uploads.split_header(layouts).filter("header IS NOT NULL")
    feed_file_counts = layouts.groupBy("feed").agg(F.sum("files").alias("feed_files"))
    column_stats = (
        layouts.selectExpr("*", "posexplode(names) AS (at, column_name)")
        .filter("column_name <> ''")
        .groupBy("feed", "column_name")
        .agg(
            # Count only the first occurrence of a name so files with duplicate columns are counted once.
            F.expr(
                "sum(if(array_position(names, column_name) = at + 1, files, 0)) AS file_count"
            ),
            F.expr("count(DISTINCT header[at]) AS spellings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return column_stats.join(feed_file_counts, "feed").selectExpr(
        "feed",
        "column_name",
        "file_count",
        "file_count / feed_files AS file_share",
        "spellings",
        "first_seen",
        "last_seen",
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits all values in each column of each file.

    Malformed lines are ignored. Dates, times and durations remain strings, as they do in the loads.
    """
    files = uploads.with_header(_files(spark, data_dir)).filter("header IS NOT NULL")
    lines = uploads.data_lines(files, ["file_id", "header"], keep_empty_files=True)
    cells = lines.selectExpr(
        "file_id", "flaw", "cells", "posexplode(header) AS (column_position, raw_name)"
    )
    cells = compute_once(
        cells,
        {
            "cell": F.expr(
                "coalesce(if(flaw IS NULL, cells[column_position], null), '')"
            )
        },
    )
    column_stats = (
        cells.withColumn("rank", cell_type_rank(F.col("cell")))
        .groupBy("file_id", "column_position", "raw_name")
        .agg(F.count("rank").alias("filled_cells"), F.max("rank").alias("rank"))
    )
    inferred_type = F.coalesce(F.get(F.lit(list(CELL_TYPES)), "rank"), F.lit("string"))
    return column_stats.withColumn("inferred_type", inferred_type).drop("rank")


def line_tallies(files: DataFrame) -> DataFrame:
    """Count ``lines`` by ``kind`` (misquoted, ragged, empty or good) for each file with a header.

    Each malformed line gets its own row, with its line number and text in ``flawed``, so a single scan feeds both
    the verdicts and the quarantine table.
    """
    lines = uploads.data_lines(
        uploads.with_header_error(files),
        ["file_id", "header_flaw"],
        keep_empty_files=True,
    )
    kind = F.expr("coalesce(flaw, if(array_max(cells) = '', 'empty', 'good')) AS kind")
    malformed_line = F.expr(
        "if(flaw IS NULL, null, struct(line_number, line)) AS flawed"
    )
    return lines.groupBy("file_id", "header_flaw", kind, malformed_line).agg(
        F.count("line").alias("lines")
    )


def compute_file_verdicts(line_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`line_tallies` into total data lines, counts by kind and a ``verdict`` for each file."""
    counts = line_counts.groupBy("file_id", "header_flaw").agg(
        F.expr("sum(lines) AS data_lines"),
        F.expr("sum(if(kind = 'misquoted', lines, 0)) AS misquoted_lines"),
        F.expr("sum(if(kind = 'ragged', lines, 0)) AS ragged_lines"),
        F.expr("sum(if(kind = 'empty', lines, 0)) AS empty_records"),
        F.expr("sum(if(kind = 'good', lines, 0)) AS good_lines"),
    )
    return counts.selectExpr(
        "* EXCEPT (header_flaw)",
        """CASE WHEN header_flaw = 'missing' THEN 'empty'
                WHEN header_flaw IS NOT NULL THEN 'bad_header'
                WHEN data_lines = 0 THEN 'no_data'
                WHEN misquoted_lines + ragged_lines > 0 THEN 'damaged'
                ELSE 'ok' END AS verdict""",
    )


def validate_extract_files(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Validate every line of every file, quarantine malformed lines and write a verdict per file."""
    target = target or scratch_target(spark, "upload-validation")
    line_counts = materialize(
        line_tallies(uploads.with_header(_files(spark, data_dir))), "line-tallies"
    )
    quarantine = line_counts.filter("flawed IS NOT NULL").selectExpr(
        "file_id", "flawed.*", "kind AS reason"
    )
    target.overwrite_all(
        {
            LINE_QUARANTINE: quarantine,
            VERDICTS_TABLE: compute_file_verdicts(line_counts),
        }
    )
    return target.read(VERDICTS_TABLE)
