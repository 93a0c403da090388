"""Synthetic documents and brute-force reference implementations that check every pair or window."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations, groupby
from random import Random

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from kerbside.llm.tokens import resolve_tokenizer_path
from kerbside.sources.tables import create_small_dataframe

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Été à Zürich 🙂 漢字",
    "nul\0byte",
    "no break",
    "12 34 !?",
    "ab" * 300,
]


def generate_text(rng: Random, num_words: int, letters: str = "abcdefghij") -> str:
    """Generate space-separated words of random letters."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edited(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = generate_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> Texts:
    """Assign unique, shuffled IDs to the texts, including negative and very large values."""
    ids = [-(2**63), 2**63 - 1, *range(-7, 7 * len(texts), 7)][: len(texts)]
    Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return create_small_dataframe(spark, texts.items(), "doc_id bigint, text string")


def token_ids(tokenizer_name: str, texts: Texts, eos_id: int) -> dict[int, list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in texts.items()
    }


def find_groups_brute_force(
    texts: Texts, threshold: Fraction = Fraction(4, 5), shingle_size: int = 5
) -> list[tuple]:
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_map))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and group_ids[a] != group_ids[b]
            and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id]) for doc_id in texts
    )


def find_repeats_brute_force(texts: Texts, window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                duplicate_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return rows
