"""Tests for language identification against naive Bayes on unhashed n-grams, and on held-out documents."""

import math
from collections import Counter
from random import Random
from zlib import crc32

import pytest

from kerbside.llm import jobs
from kerbside.llm.language import NgramFeatures, fit_language_model, identify_languages
from kerbside.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def count_reference_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_ngram_counts_cover_full_texts_without_crossing_boundaries():
    texts = ["", "Ab é🙂", generate_text(Random(1), 20_000, "abc"), "b"]
    actual = [Counter() for _ in texts]
    for rows, buckets, counts in NgramFeatures(order=3, bits=23).counts(texts):
        for row, bucket, count in zip(rows, buckets, counts):
            actual[row][bucket] += count
    assert [sorted(counts.values()) for counts in actual] == [
        sorted(count_reference_ngrams(text).values()) for text in texts
    ]


def test_scores_are_naive_bayes_posteriors(spark):
    rows = [
        (1, "aab ab", "x"),
        (2, "ba", "x"),
        (3, "bba b", "y"),
        (4, "aaaa", None),
        (5, None, "z"),
    ]
    model = fit_language_model(create_small_dataframe(spark, rows, LABELLED_SCHEMA))
    ngram_counts = {
        "x": count_reference_ngrams("aab ab") + count_reference_ngrams("ba"),
        "y": count_reference_ngrams("bba b"),
    }

    def joint_score(language, prior):
        total = ngram_counts[language].total() + 0.1 * 2**18
        return prior * math.prod(
            ((ngram_counts[language][ngram] + 0.1) / total) ** (n / 3)
            for ngram, n in count_reference_ngrams("BB").items()
        )

    predictions = collect_sorted_rows(
        identify_languages(
            documents(spark, {1: "BB", 2: None, 3: "", 4: "12 ?!\n🙂"}), model
        )
    )
    assert predictions[0] == (
        1,
        "y",
        pytest.approx(
            joint_score("y", 1) / (joint_score("x", 2) + joint_score("y", 1)), rel=1e-5
        ),
    )
    assert predictions[1:] == [(2, "und", 0), (3, "und", 0), (4, "und", 0)]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = create_small_dataframe(
        spark, [(1, "same", "y"), (2, "same", "x")], LABELLED_SCHEMA
    )
    assert collect_sorted_rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "x", 0.5),
        (2, "x", 0.5),
    ]
    assert collect_sorted_rows(
        identify_languages(docs, fit_language_model(docs.limit(0)))
    ) == [(1, "und", 0), (2, "und", 0)]


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = jobs.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            *(
                ("zzz", "secret")
                if crc32(str(doc_id).encode()) % 5 == 0
                else ("aaa", "known")
            ),
        )
        for doc_id in range(40)
    ]
    create_small_dataframe(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = set(
        collect_sorted_rows(
            jobs.document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
        )
    )
    assert predictions == {(False, "known"), (True, "known")}
