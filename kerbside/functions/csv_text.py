"""Expressions for parsing CSV text stored in a column, with one record per line and RFC 4180 quoting.

``from_csv`` needs a single schema for all rows and silently repairs malformed quotes, so it cannot validate files with
differing schemas. The regexes are possessive, so they run in linear time and constant stack space on any line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CELL_PATTERN = r'(?>"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'

# Cell types in widening order: each type can hold every value of the preceding types.
CELL_TYPES = ("int", "bigint", "double", "string")

_NUMERIC_TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}


def lines(content: Column | str) -> Column:
    """Split file content into lines, keeping empty lines and stripping any leading byte-order mark."""
    return F.split(F.regexp_replace(content, rf"\A{_BYTE_ORDER_MARK}", ""), r"\r?\n")


def header_line(content: Column | str) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return F.regexp_extract(
        content, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )


def has_valid_quoting(line: Column) -> Column:
    """Return whether every cell either contains no quotes or is fully enclosed in quotes that close on this line."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    )


def cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is invalid."""
    # Cells never contain a line feed, so it is a safe replacement for the comma delimiter.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",{_CELL_PATTERN}", "\n$1$2"
    )
    unquoted = F.split(
        F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"')), "\n"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting(line), unquoted
    )


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, or return null if invalid. Numbers must be plain decimals and within range."""
    if data_type in _NUMERIC_TYPE_PATTERNS:
        cell = F.when(cell.rlike(rf"\A{_NUMERIC_TYPE_PATTERNS[data_type]}\z"), cell)
    return cell.try_cast(data_type)


def cell_type_rank(cell: Column) -> Column:
    """Return the ``CELL_TYPES`` index of the narrowest type that can hold a cell, or null for an empty cell."""
    integer = cell.try_cast("bigint")
    integer_rank = (
        F.when(integer.between(-(2**31), 2**31 - 1), 0)
        .when(integer.isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(cell.isNull() | (cell == ""), None)
        .when(cell.rlike(r"\A[+-]?[0-9]++\z"), integer_rank)
        .when(cell.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"), 2)
        .otherwise(3)
    )
