"""Tests for content-defined chunking against a byte-by-byte reference, and for containment scores."""

from random import Random
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.arrays import splitmix64
from kerbside.llm.fingerprints import ChunkingConfig, containment, fingerprint
from kerbside.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

GEAR_TABLE = splitmix64(np.arange(256)).tolist()
LONG_TEXT = generate_text(Random(1), 30_000)


def chunk_byte_by_byte(data: bytes) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + GEAR_TABLE[byte]) & 0xFFFF
        zero_bits = 7 if end - start <= 64 else 5
        if (
            end - start >= 16
            and rolling_hash >> (16 - zero_bits) == 0
            or end - start == 256
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def compute_containments(spark, pairs):
    pairs_df = create_small_dataframe(spark, pairs, "part string, whole string")
    return [
        score
        for (score,) in pairs_df.select(
            containment(fingerprint("part"), fingerprint("whole"))
        ).collect()
    ]


def test_chunks_match_rolling_hash_reference_regardless_of_adjacent_texts():
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *(LONG_TEXT[:size] for size in range(300))]
    assert list(ChunkingConfig().chunks(pa.array(texts))) == [
        chunk_byte_by_byte((text or "").encode()) for text in texts
    ]


def test_normalisation_reduces_chunk_size_variance():
    std_devs = [
        pstdev(
            map(len, next(ChunkingConfig(level=level).chunks(pa.array([LONG_TEXT]))))
        )
        for level in (0, 1, 2)
    ]
    assert std_devs[0] > 1.3 * std_devs[1] > 1.6 * std_devs[2]


def test_containment_weights_distinct_chunks_by_length(spark):
    part = LONG_TEXT[:3000] * 2
    whole = LONG_TEXT[1500:9000]
    part_chunks, whole_chunks = (
        set(chunk_byte_by_byte(text.encode())) for text in (part, whole)
    )
    assert compute_containments(spark, [(part, whole)]) == [
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
    ]


def test_containment_is_shift_resistant_and_asymmetric(spark):
    text = LONG_TEXT[:20_000]
    other = LONG_TEXT[20_000:40_000]
    pairs = [
        (text, text),
        (text, f"é{text}"),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    assert compute_containments(spark, pairs) == pytest.approx(
        [1, 1, 1, 0.5, 0], abs=0.02
    )


def test_empty_text_is_contained_only_in_empty_text(spark):
    assert compute_containments(
        spark, [(None, ""), ("", "x"), ("x", None), ("x", "x")]
    ) == [1, 0, 0, 1]


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(ValueError, match="ascend"):
        ChunkingConfig(least=128)
