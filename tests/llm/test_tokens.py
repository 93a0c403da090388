"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from kerbside.llm import jobs, tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, token_ids

WHITESPACE_CHARS = "\t\r\x0b\x1c\x85\xa0  　" + " \n" * 5
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aZé1.,'́Σ漢🙂\0\x7f",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [doc_token_ids.tolist() for doc_token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [jobs.RECORD_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_word_encoding_matches_full_text_encoding_for_mixed_whitespace_and_scripts(
    name, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100_000)
    encoder = tokens.Encoder(
        Path(tokens.resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert encoder.by_words
    rng = Random(3)
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1000)]
        for _ in range(5)
    ]
    for texts in [
        *batches,
        [""],
        ["a"],
        ["in Utah, utah or Utahn hills"],
        [text or "" for text in EDGE_CASE_TEXTS],
    ]:
        assert encode_to_lists(encoder, texts) == list(
            token_ids(name, dict(enumerate(texts)), 7).values()
        )


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_spaces():
    model = models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    encoder = tokens.Encoder(Tokenizer(model).to_str())
    assert not encoder.by_words and encode_to_lists(encoder, ["a a", "", "a"]) == [
        [3, 7],
        [7],
        [0, 7],
    ]
