"""Tests for every document operator and pipeline stage on synthetic edge-case rows and on an empty table."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside.llm import jobs
from kerbside.llm.documents import deduplicate_by_key
from kerbside.llm.fingerprints import fingerprint
from kerbside.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ROWS = [
    (None, "no id", "en", "web", 5),
    (None, None, None, None, None),
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    *[(3, "sent twice", "en", "web", 10)] * 2,
    (4, "one version", "en", None, None),
    (4, "other version", None, "web", 13),
    (5, generate_text(Random(1), 200_000, "abc") + "a" * 100_000, "en", "web", None),
    (6, "sent twice", "en", "web", 10),
]
CONFLICTING_COLUMN_NAMES = "block content count data digest document key kept lane member offset position row score size slot".split()

KEPT_BY_STAGE = {
    "language_id": [3, 4, 5, 6],
    "exact_dedup": [1, 3, 4, 5],
    "ngram_jaccard_join": [1, 2, 3, 4, 5],
    "source_mixing": [1, 2, 3, 4, 5, 6],
}


def fingerprints(spark, data_dir):
    return deduplicate_by_key(read_table(spark, data_dir, "documents")).select(
        "doc_id", fingerprint("text")
    )


def first_pieces(spark, data_dir):
    return jobs.packed_pieces(spark, data_dir).filter("start = 0")


JOBS = [
    jobs.source_mix,
    fingerprints,
    jobs.token_records,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.document_languages,
    jobs.exact_duplicates,
    jobs.archived_pages,
    first_pieces,
]


def write_data_dir(spark, data_dir, rows):
    extra_columns = {
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")),
        "a.b": F.create_map(F.lit(1), F.lit(2)),
    }
    docs = (
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .withColumns(extra_columns)
        .coalesce(2)
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pages = docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )
    pages.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("odd"), ROWS)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("empty"), [])


def test_deduplicate_by_key_keeps_entire_row_with_max_text(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    deduplicated_df = deduplicate_by_key(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 4"), "text", "lang", "source"
    ) == [("other version", None, "web")]


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_id_and_no_rows_for_empty_input(
    spark, odd_dir, empty_dir, job
):
    edge_case_df = job(spark, odd_dir)
    empty_df = job(spark, empty_dir)
    assert sorted(row[0] for row in edge_case_df.collect()) == [1, 2, 3, 4, 5, 6]
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, odd_dir, name, stage):
    docs = read_table(spark, odd_dir, "documents")
    result_df = stage(spark, docs, odd_dir)
    assert result_df.dtypes == docs.dtypes
    assert sorted((row.doc_id, row.position) for row in result_df.collect()) == [
        (doc_id, "extra") for doc_id in KEPT_BY_STAGE[name]
    ]


def test_last_stage_packs_each_id_once(spark, odd_dir):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, read_table(spark, odd_dir, "documents"), odd_dir
    )
    assert collect_sorted_rows(pieces_df.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(1, 7)
    ]


def test_pipeline_returns_no_rows_for_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
