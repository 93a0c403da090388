"""Tests for corpus-wide key counts and rebatching by key."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import blocks
from kerbside.llm.arrays import splitmix64
from kerbside.llm.tasks import rebatch_by_key
from tests.llm.corpus import documents


@pytest.mark.parametrize("without_relays", [1000, 1])
def test_each_block_receives_global_key_counts(spark, monkeypatch, without_relays):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(blocks, "MAX_BLOCKS_WITHOUT_RELAYS", without_relays)
    rng = Random(8)
    numbers_by_doc = [
        [int(rng.paretovariate(0.3)) % 10**9 for _ in range(rng.randrange(30))]
        for _ in range(100)
    ]

    def parse_numbers(block):
        return np.array(
            [int(word) for text in block["data"].to_pylist() for word in text.split()],
            np.int64,
        )

    def build_counts_table(block, get_counts):
        return pa.table(
            {
                "number": parse_numbers(block),
                "total": get_counts(splitmix64(parse_numbers(block))),
            }
        )

    doc_blocks = blocks.Blocks.of(
        documents(
            spark,
            {
                doc_id: " ".join(map(str, numbers))
                for doc_id, numbers in enumerate(numbers_by_doc)
            },
        )
    )
    result = doc_blocks.map_with_counts(
        lambda block: splitmix64(parse_numbers(block)),
        build_counts_table,
        "number long, total long",
    )
    totals = Counter(number for numbers in numbers_by_doc for number in numbers)
    assert doc_blocks.count > 16
    assert sorted(result.collect()) == [
        (number, totals[number]) for number in sorted(totals.elements())
    ]


def test_rebatching_preserves_groups_and_is_independent_of_input_batch_size():
    keys = pa.table({"key": sorted(Random(9).choices([*range(60), *[7] * 30], k=300))})
    results = [
        [
            batch["key"].to_pylist()
            for batch in rebatch_by_key(keys.to_batches(size), "key", rows=16)
        ]
        for size in (1, 23, 300)
    ]
    assert results[0] == results[1] == results[2]
    assert sum(results[0], []) == keys["key"].to_pylist()
    assert sum(len(set(batch)) for batch in results[0]) == len(keys["key"].unique())
