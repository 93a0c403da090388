"""Parse uploaded CSV files stored one per row, with the full text in ``content``.

Every file has its own header, so cells are mapped to columns per file. Parsing a file requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import csv_text
from kerbside.functions.names import normalize_name_expr, quoted, text_literal
from kerbside.operators.columns import compute_once

_DUPLICATE_NAMES_SQL = (
    "array_distinct(filter(_sorted, (name, at) -> name = get(_sorted, at + 1)))"
)


def with_header_line(files_df: DataFrame) -> DataFrame:
    """Add ``header_line``, which is an empty string for files with no lines."""
    return compute_once(files_df, {"header_line": csv_text.header_line("content")})


def split_header(files_df: DataFrame) -> DataFrame:
    """Split ``header_line`` into the arrays ``header`` and ``names``, both null if it is missing or misquoted."""
    header_line = F.col("header_line")
    parsed_df = compute_once(
        files_df, {"header": F.when(header_line != "", csv_text.cells(header_line))}
    )
    return compute_once(
        parsed_df,
        {"names": F.transform("header", lambda cell: normalize_name_expr(cell))},
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header_line``, its raw cells as ``header`` and their normalized ``names``."""
    return split_header(with_header_line(files_df))


def with_duplicate_names(files_df: DataFrame) -> DataFrame:
    """Add ``repeated_names``, the non-empty ``names`` that occur more than once."""
    sorted_names_df = compute_once(
        files_df, {"_sorted": F.expr("sort_array(array_remove(names, ''))")}
    )
    return sorted_names_df.withColumn(
        "repeated_names", F.expr(_DUPLICATE_NAMES_SQL)
    ).drop("_sorted")


def with_header_error(files_df: DataFrame) -> DataFrame:
    """Validate parsed headers and add ``header_flaw``: ``missing``, ``misquoted``, ``repeated_name`` or null."""
    header_error = F.expr("""CASE WHEN header_line = '' THEN 'missing'
                WHEN header IS NULL THEN 'misquoted'
                WHEN size(repeated_names) > 0 THEN 'repeated_name' END""")
    return compute_once(
        with_duplicate_names(files_df), {"header_flaw": header_error}
    ).drop("repeated_names")


def data_lines(
    files_df: DataFrame, passthrough_cols: Sequence[str], keep_empty_files: bool = False
) -> DataFrame:
    """Explode files with parsed headers into one row per non-empty data line.

    Returns ``passthrough_cols``, the 1-based ``line_number`` among data lines, ``line``, its ``cells``, and ``flaw``:
    ``misquoted``, ``ragged`` or null for a valid line. If the header is misquoted, every line is marked misquoted.
    With ``keep_empty_files``, a file with no data lines produces one row with a null line.
    """
    line_arrays_df = compute_once(
        files_df, {"_lines": F.array_remove(csv_text.lines("content"), "")}
    )
    explode_func = "posexplode_outer" if keep_empty_files else "posexplode"
    lines_df = line_arrays_df.selectExpr(
        *passthrough_cols, "array_size(header) AS _width", "_lines"
    ).selectExpr(
        *passthrough_cols,
        "_width",
        f"{explode_func}(slice(_lines, 2, size(_lines))) AS (_position, line)",
    )
    return compute_once(lines_df, {"cells": csv_text.cells(F.col("line"))}).selectExpr(
        *passthrough_cols,
        "_position + 1 AS line_number",
        "line",
        "cells",
        """CASE WHEN line IS NULL THEN null
                WHEN _width IS NULL OR cells IS NULL THEN 'misquoted'
                WHEN size(cells) <> _width THEN 'ragged' END AS flaw""",
    )


def find_malformed_lines(files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_number``, ``line`` and ``reason`` per malformed data line. Requires parsed headers."""
    malformed_df = data_lines(files_df, ["file_id"]).filter("flaw IS NOT NULL")
    return malformed_df.selectExpr("file_id", "line_number", "line", "flaw AS reason")


def records(
    files_df: DataFrame, passthrough_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse valid data lines into string ``columns``, matched by normalized name. Requires parsed headers.

    Duplicate header names resolve to the first occurrence. Empty cells and missing columns become null.
    """
    column_names_sql = f"array({', '.join(map(text_literal, columns))})"
    column_indices = F.expr(
        f"transform({column_names_sql}, name -> int(array_position(names, name)) - 1)"
    )
    valid_df = data_lines(
        compute_once(files_df, {"_places": column_indices}),
        [*passthrough_cols, "_places"],
    ).filter("flaw IS NULL")
    aligned_df = valid_df.selectExpr(
        *passthrough_cols,
        "transform(_places, at -> nullif(get(cells, at), '')) AS _values",
    )
    return aligned_df.selectExpr(
        *passthrough_cols,
        *(f"_values[{i}] AS {quoted(column)}" for i, column in enumerate(columns)),
    )
