"""Deduplicate documents by id and normalize their schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row for each non-null ``key``.

    The row with the greatest ``content`` is kept, with ties broken by the other columns. Keys are checked first, so
    full rows are not shuffled when the keys are already unique and non-null.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .isEmpty()
    ):
        return valid_df
    _log.warning("some rows lack or share their %s; each %s counts once", key, key)
    row = F.struct("*")
    packed_df = valid_df.select(
        F.col(key).alias("key"), F.col(content).alias("content"), row.alias("row")
    )
    max_row = F.max_by("row", F.struct("content", F.col("row").cast("string")))
    return packed_df.groupBy("key").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    )
