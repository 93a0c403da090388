"""Rename, select and reshape columns. None of these operations triggers a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.names import normalize_name, quoted


class NameCollision(ValueError):
    """Raised when multiple headers resolve to the same column name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names."""
    return select_headers(df)


def select_headers(df: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Select columns by raw header, or all columns if ``headers`` is empty, and normalise their names."""
    index_by_name = resolve_columns(df.columns, headers)
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.selectExpr(
        *(f"_{i} AS {quoted(name)}" for name, i in index_by_name.items())
    )


def resolve_columns(
    raw_headers: Sequence[str], headers: Sequence[str] = ()
) -> dict[str, int]:
    """Map the normalised name of each of ``headers`` (all by default) to its index in ``raw_headers``.

    Only selected columns are checked for collisions, so an extract with conflicting headers can be partially loaded.
    """
    indices = [_find_header_index(header, raw_headers) for header in headers] or range(
        len(raw_headers)
    )
    names = [normalize_name(raw_headers[i], i) for i in indices]
    name_counts = Counter(names)
    collisions = [
        f"{raw_headers[i]!r} gives {name}"
        for i, name in zip(indices, names)
        if name_counts[name] > 1
    ]
    if collisions:
        raise NameCollision(f"column names collide: {', '.join(collisions)}")
    return dict(zip(names, indices))


def _find_header_index(header: str, raw_headers: Sequence[str]) -> int:
    exact_matches = [i for i, name in enumerate(raw_headers) if name == header]
    matches = exact_matches or [
        i for i, name in enumerate(raw_headers) if name.lower() == header.lower()
    ]
    if not matches:
        raise ValueError(f"no header {header!r} among {list(raw_headers)}")
    if len(matches) > 1:
        raise NameCollision(f"several columns have the header {header!r}")
    return matches[0]


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as parsed timestamps, evaluating each only once per row.

    With ``withColumns``, Spark inlines an expression into every downstream filter that references its column. These
    filters cannot be pushed through a generator, so a single-row generator prevents repeated evaluation.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot ``columns`` into ``name`` and ``value`` columns, keeping the ``ids`` columns and any null values."""
    return df.unpivot(
        [quoted(column) for column in ids],
        [quoted(column) for column in columns],
        name,
        value,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
