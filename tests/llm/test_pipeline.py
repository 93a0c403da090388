"""Tests that the corpus pipeline's packed sequences reflect the results of every stage."""

import string
from collections import Counter
from random import Random

import corpus_pipeline
from kerbside.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_removes_junk_and_duplicates_and_downsamples_large_source(spark, tmp_path):
    rng = Random(7)
    sources = ["books"] * 16 + ["web"] * 144
    clean_rows = [
        (generate_text(rng, 100, ("vwxyz", "abcde")[i % 2]), f"l{i % 2}", source)
        for i, source in enumerate(sources)
    ]
    texts_to_drop = [
        "1234 %%% 5678",
        clean_rows[0][0].replace(" ", ""),
        f"{clean_rows[2][0]} vwxyz",
    ]
    rows = [*clean_rows, *((text, "l0", "books") for text in texts_to_drop)]
    docs = create_small_dataframe(
        spark,
        [(doc_id, *row, len(row[0])) for doc_id, row in enumerate(rows)],
        DOCUMENT_SCHEMA,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    packed_lengths, doc_lengths = Counter(), {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed_lengths[piece.doc_id] += piece.length
        doc_lengths[piece.doc_id] = piece.doc_tokens
    assert packed_lengths == doc_lengths
    assert set(range(16)) <= set(packed_lengths) <= set(range(160))
    # Square-root weighting gives a 1:3 books-to-web ratio. Mixing stops at the fifth "books" slot, when that source is exhausted.
    assert 48 <= len(packed_lengths) - 16 <= 60


def test_drops_texts_in_unknown_languages(spark, medium_dir):
    rng = Random(3)
    labelled_rows = (
        read_table(spark, medium_dir, "documents")
        .filter("n_chars > 500")
        .orderBy("doc_id")
        .limit(200)
        .collect()
    )
    # Synthetic inputs: random words in Cyrillic, Chinese and Latin scripts, and a text with a long list of numbers.
    unknown_lang_texts = [
        generate_text(rng, 200, alphabet)
        for alphabet in ("абвгдежзик", "漢字文本語言", string.ascii_lowercase)
    ]
    unlabelled_texts = [
        labelled_rows[0].text,
        f"{labelled_rows[0].text} {rng.sample(range(10**12), len(labelled_rows[0].text))}",
    ]
    rows = [
        *((row.text, row.lang) for row in labelled_rows[1:]),
        *((text, None) for text in [*unlabelled_texts, *unknown_lang_texts]),
    ]
    docs = create_small_dataframe(
        spark,
        [
            (doc_id, text, lang, "web", len(text))
            for doc_id, (text, lang) in enumerate(rows)
        ],
        DOCUMENT_SCHEMA,
    )
    retained_rows = corpus_pipeline.keep_known_languages(
        spark, docs, "unused"
    ).collect()
    assert (
        sorted(row.text for row in retained_rows if row.lang is None)
        == unlabelled_texts
    )
    assert len(retained_rows) == len(rows) - len(unknown_lang_texts)


def test_mixing_stage_interleaves_sources(spark):
    docs = create_small_dataframe(
        spark,
        [(doc_id, "text", "en", "ab"[doc_id // 12], 4) for doc_id in range(24)],
        DOCUMENT_SCHEMA,
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs, "unused")
    assert "".join(row.source for row in mixed_df.collect()) == "aaaabbbb" * 3
