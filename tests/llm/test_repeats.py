"""Tests for substring deduplication against brute-force references that check every suffix or window."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from kerbside.llm import blocks, jobs
from kerbside.llm.anchors import find_segments
from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.repeats import remove_duplicate_substrings
from kerbside.llm.suffixes import longest_previous_factors, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    find_repeats_brute_force,
    assign_random_ids,
)
from tests.support import get_physical_plan, collect_sorted_rows


def generate_texts_with_repeats(seed):
    rng = Random(seed)
    passage = generate_text(rng, 40)
    base = generate_text(rng, 200)
    texts_with_passage = [
        f"{generate_text(rng, rng.randrange(30))}{passage[: rng.randrange(90, 220)]}{i}"
        for i in range(60)
    ]
    periodic_texts = ["a" * 700, "b" + "a" * 100, "é" * 120, "\0" * 101, passage * 3]
    duplicates = [base, base, *(edited(rng, base, 3) for _ in range(8))]
    return assign_random_ids(
        [*EDGE_CASE_TEXTS, *texts_with_passage, *periodic_texts, *duplicates], seed
    )


@pytest.mark.parametrize("at_least", [1, 6, 12])
def test_longest_previous_factors_match_brute_force(at_least):
    text = bytes(Random(at_least).choices(b"\0\0\0\xff", k=300))
    prefixes = [text[i : i + 12] for i in range(len(text) - 11)]
    match_lengths = [
        max(len(commonprefix([prefix, earlier])) for earlier in [b"", *prefixes[:i]])
        for i, prefix in enumerate(prefixes)
    ]
    order, lcp = suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(prefixes)), depth=12
    )
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert longest_previous_factors(order, lcp, at_least).tolist() == [
        n * (n >= at_least) for n in match_lengths
    ]


@pytest.mark.parametrize("window", [1, 9, 100])
def test_each_window_belongs_to_one_segment_and_equal_windows_share_an_anchor(window):
    texts = [
        (text or "").encode() for text in generate_texts_with_repeats(1).values()
    ] * 3
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    anchor_by_window, starts = {}, []
    for start, window_count, anchor in zip(
        *find_segments(np.frombuffer(data, np.uint8), offsets, window)
    ):
        starts += range(start, start + window_count)
        assert all(
            anchor_by_window.setdefault(data[i : i + window], anchor) == anchor
            for i in starts[-window_count:]
        )
    assert starts == [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end - window + 1)
    ]


def test_removes_later_occurrences_and_matches_never_span_document_boundaries(spark):
    texts = {1: "abcd-ef", 2: "gh+abc", 3: "efgh", 4: "xabcdyabcd-e", 5: "zzzzzz"}
    actual = collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, texts), window=4), "doc_id", "kept"
    )
    assert actual == [
        (1, b"abcd-ef"),
        (2, b"gh+abc"),
        (3, b"efgh"),
        (4, b"xy"),
        (5, b"z"),
    ]


@pytest.mark.parametrize("window, group_size", [(100, 2048), (100, 3), (8, 5)])
def test_matches_brute_force_regardless_of_block_and_anchor_splits(
    spark, many_tasks, monkeypatch, window, group_size
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    texts = generate_texts_with_repeats(group_size)
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, texts), window, group_size)
    ) == find_repeats_brute_force(texts, window)


def test_job_matches_brute_force_with_one_file_scan_in_plan(
    spark, sample_dir, sample_texts
):
    result_df = jobs.repeated_passages(spark, sample_dir)
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in find_repeats_brute_force(
            sample_texts, 100
        )
    ]
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
