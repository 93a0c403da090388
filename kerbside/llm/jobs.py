"""Jobs that run the operators with production settings on the full tables in a data directory.

When an operator's output is large, the job returns sizes and digests instead so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.chats import format_chats
from kerbside.llm.copies import find_exact_duplicates
from kerbside.llm.jaccard import find_near_duplicate_groups
from kerbside.llm.language import fit_language_model, identify_languages
from kerbside.llm.mixing import mix_sources, compute_temperature_weights
from kerbside.llm.packing import pack_documents
from kerbside.llm.records import read_token_records, write_token_records
from kerbside.llm.repeats import remove_duplicate_substrings
from kerbside.llm.tokens import resolve_tokenizer_path
from kerbside.llm.warc import PAGE_ID_PATTERN, read_archives, write_archives
from kerbside.sources.tables import read_table
from kerbside.workspace import make_scratch_path

# Tokenizer file and end-of-document token id for each output.
RECORD_TOKENIZER = "byte_bpe_50k.json"
RECORD_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_temperature_weights(docs))


def token_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ``folder`` as binary records, then read back and summarize each record."""
    folder = folder or make_scratch_path(spark, "token-records")
    docs = read_table(spark, data_dir, "documents")
    write_token_records(
        docs, folder, resolve_tokenizer_path(RECORD_TOKENIZER), RECORD_END_ID
    )
    return read_token_records(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize removed and kept bytes per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% flagged as ``held_out`` are excluded from model training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to ``folder`` as WARC archives, then read back and summarize each valid record."""
    folder = folder or make_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return (
        read_archives(spark, folder)
        .filter("problem IS NULL")
        .select(
            _parse_page_id("record_id").alias("page_id"),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            _parse_page_id("refers_to").alias("refers_to"),
        )
    )


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, PAGE_ID_PATTERN, 1).cast("long")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens and return one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a CRC-32 checksum of the piece's token ids."""
    return sequences.select("*", F.inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(token_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
        "rank",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, for training on the assistant's turns."""
    return format_chats(read_table(spark, data_dir, "conversations"))
