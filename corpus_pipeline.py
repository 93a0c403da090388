"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage. Each result is
materialized to shared storage, so losing an executor only recomputes tasks of the current stage. Every stage
except the last preserves its input columns.

Every stage drops rows with a null id and deduplicates by id. Nulls in other columns, texts of any length and
extra columns of any name pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.copies import find_exact_duplicates
from kerbside.llm.documents import deduplicate_by_key
from kerbside.llm.jaccard import find_near_duplicate_groups
from kerbside.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, explode_pieces
from kerbside.llm.language import UNDETERMINED, fit_language_model, identify_languages
from kerbside.llm.mixing import mix_sources, compute_temperature_weights
from kerbside.llm.packing import pack_documents
from kerbside.llm.tokens import resolve_tokenizer_path
from kerbside.operators.joins import fits_broadcast
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

MIN_LANGUAGE_SCORE = 0.65
# A text must score closer to typical texts of its language than to the random baseline.
MIN_LANGUAGE_FIT = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as a labelled language.

    Unlabelled documents are classified like any other. If the corpus has no labels, every document is dropped.
    Other scripts and random letters are dropped because they fit no language. Very short texts can still pass, as can
    texts in an unlabelled language whose spelling resembles a labelled one.
    """
    predictions = identify_languages(docs, fit_language_model(docs), MIN_LANGUAGE_FIT)
    return _exclude_rejected(
        docs,
        predictions.filter(
            (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return _exclude_rejected(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words are always kept."""
    return _exclude_rejected(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, weighting each source by the square root of its size, and return them in mixture order."""
    positions = (
        mix_sources(docs, compute_temperature_weights(docs))
        .filter("selected")
        .select("doc_id", "position")
    )
    unique_docs = deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    return (
        unique_docs.join(positions, "doc_id").orderBy("position").select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack consecutive documents of the stored mixture into sequences of up to 2,048 tokens, one row per piece."""
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Remove rejected documents with an anti join. If the rejected ids fit in a broadcast, no text is shuffled."""
    rejected_ids = materialize(rejected_df.select("doc_id"), "rejected")
    unique_docs = deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    return unique_docs.join(
        F.broadcast(rejected_ids) if fits_broadcast(rejected_ids) else rejected_ids,
        "doc_id",
        "left_anti",
    ).select("document.*")
