"""Skew-resistant exact deduplication, using only Spark SQL.

Duplicates are aggregated in three stages: per task, per digest and salt, and across salts. The full content is part
of the key at every stage, so the digest only speeds up comparisons and a collision cannot cause a false match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.documents import get_document_texts
from kerbside.llm.tasks import get_shuffle_partitions

# Adjacent ids are usually read by the same task. Sharing a salt lets it combine their duplicates map-side.
_IDS_PER_SALT_BITS = 10


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from ``text``."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``digest`` per document.

    Among documents with the same normalised text, the one with the most code points is kept, with ties broken by the
    smallest id. Null and empty texts are duplicates of each other. Texts are never truncated. Rows with a null id are
    dropped, repeated ids are deduplicated, extra columns are ignored, and empty input produces empty output.
    """
    salt = F.pmod(
        F.xxhash64(F.shiftright("doc_id", _IDS_PER_SALT_BITS)),
        F.lit(get_shuffle_partitions(docs.sparkSession)),
    )
    normalised = get_document_texts(docs).select(
        normalise(F.col("text")).alias("content"),
        salt.alias("salt"),
        F.struct((-F.length("text")).alias("shortness"), "doc_id").alias("member"),
    )
    # Spark's partial aggregation is the per-task stage. Each list holds no text and at most one partition's share of ids.
    salted_groups = (
        normalised.groupBy(digest(F.col("content")).alias("digest"), "salt", "content")
        .agg(F.collect_list("member").alias("members"))
        .withColumn("winner", F.array_min("members"))
    )
    content_window = Window.partitionBy("digest", "content")
    group_summaries = salted_groups.select(
        F.col("winner.doc_id").alias("winner_id"),
        F.min("winner").over(content_window)["doc_id"].alias("keep_id"),
        F.sum(F.size("members")).over(content_window).alias("group_size"),
        "digest",
    )
    members = salted_groups.select(
        F.col("winner.doc_id").alias("winner_id"), F.col("members.doc_id").alias("ids")
    )
    return (
        members.join(group_summaries, "winner_id")
        .withColumn("doc_id", F.explode("ids"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "digest",
        )
    )
