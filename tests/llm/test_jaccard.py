"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from kerbside.llm import blocks, jaccard, jobs
from kerbside.llm.shingles import overlap_bound
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    find_groups_brute_force,
    generate_text,
    assign_random_ids,
)
from tests.support import collect_sorted_rows


def generate_near_duplicates(seed):
    """Generate chains of successively edited texts, many near the similarity threshold, plus texts with a shared prefix."""
    rng = Random(seed)
    prefix, texts = generate_text(rng, 45), []
    for _ in range(25):
        texts.append(generate_text(rng, rng.randrange(8, 90)))
        for _ in range(rng.randrange(8)):
            texts.append(edited(rng, texts[-1], rng.randrange(3)))
    prefixed_texts = [
        f"{prefix} {generate_text(rng, rng.randrange(3, 12))}" for _ in range(40)
    ]
    return assign_random_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts, *prefixed_texts], seed
    )


def test_suffix_filter_never_underestimates_overlap_and_often_prunes():
    rng, tighter_count = Random(5), 0
    for _ in range(500):
        a, b = (sorted(rng.sample(range(40), rng.randrange(30))) for _ in range(2))
        bound = overlap_bound(np.array(a), np.array(b), depth=2)
        assert len({*a} & {*b}) <= bound <= min(len(a), len(b))
        tighter_count += bound < min(len(a), len(b))
    assert tighter_count > 200


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(word_count):
        return " ".join(f"w{i}" for i in range(word_count))

    texts = {
        1: make_text(29),
        2: make_text(24).upper(),
        3: make_text(20),
        4: make_text(16),
    }
    texts |= {5: "É b", 6: "é\tB", 7: " é b", 8: "", 9: None}
    expected = [
        (1, 25, 1),
        (2, 20, 1),
        (3, 16, 1),
        (4, 12, 4),
        (5, 1, 5),
        (6, 1, 6),
        (7, 1, 6),
        (8, 0, 8),
        (9, 0, 9),
    ]
    assert (
        collect_sorted_rows(jaccard.find_near_duplicate_groups(documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.55", 2), ("1", 3)])
def test_groups_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8000)
    texts = generate_near_duplicates(width)
    groups_df = jaccard.find_near_duplicate_groups(
        documents(spark, texts), float(threshold), width
    )
    assert collect_sorted_rows(groups_df) == find_groups_brute_force(
        texts, Fraction(threshold), width
    )


def test_large_cluster_verifies_few_pairs_and_none_twice(
    spark, many_tasks, monkeypatch
):
    rng = Random(6)
    base = generate_text(rng, 150)
    texts = dict(
        enumerate(
            [*(edited(rng, base, rng.randint(1, 4)) for _ in range(400)), *[base] * 100]
        )
    )
    verified_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        verified_pairs.extend(
            frozenset(pair) for pair in pairs.select("a", "b").collect()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    assert collect_sorted_rows(
        jaccard.find_near_duplicate_groups(documents(spark, texts))
    ) == find_groups_brute_force(texts)
    assert len(set(verified_pairs)) == len(verified_pairs) < 4 * len(texts)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, sample_dir)
    ) == find_groups_brute_force(sample_texts)
