"""Tests for token records: round trips, the on-disk format, and detection of simulated corruption."""

import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from kerbside.llm import jobs, records
from kerbside.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    assign_random_ids,
)
from tests.support import collect_sorted_rows

TEXTS = assign_random_ids(
    [
        *EDGE_CASE_TEXTS,
        *(generate_text(Random(size % 9), size) for size in range(40)),
        "same",
        "same",
    ]
)


def write_test_records(spark, output_dir, texts, end_id=0):
    records.write_token_records(
        documents(spark, texts),
        str(output_dir),
        resolve_tokenizer_path(jobs.RECORD_TOKENIZER),
        end_id,
    )
    return str(output_dir)


def build_expected_rows(texts, end_id=0):
    encoded_docs = sorted(token_ids(jobs.RECORD_TOKENIZER, texts, end_id).items())
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]


def test_records_are_sorted_across_shards_and_support_shuffled_reads(
    spark, tmp_path, many_tasks
):
    output_dir = write_test_records(spark, tmp_path / "token ids 100%", TEXTS)
    assert [
        tuple(row) for row in records.read_token_records(spark, output_dir).collect()
    ] == build_expected_rows(TEXTS)
    shuffled = [
        tuple(row)
        for row in records.read_token_records(
            spark, output_dir, shuffle_seed=1
        ).collect()
    ]
    assert shuffled != sorted(shuffled) == build_expected_rows(TEXTS)

    shards = sorted((tmp_path / "token ids 100%").glob("*.rec"))
    data = b"".join(shard.read_bytes() for shard in shards)
    decoded = []
    while data:
        length, _, doc_id, width = struct.unpack_from("<QIqB", data)
        decoded.append(
            (
                doc_id,
                np.frombuffer(data[21 : 12 + length], f"<u{width}")
                .astype("<u4")
                .tobytes(),
            )
        )
        data = data[16 + length :]
    assert len(shards) > 1 and decoded == [
        (doc_id, ids) for doc_id, _, _, ids in build_expected_rows(TEXTS)
    ]


def test_token_ids_over_16_bits_use_wider_storage(spark, tmp_path):
    output_dir = write_test_records(spark, tmp_path / "wide", {1: "a b"}, end_id=70_000)
    assert collect_sorted_rows(
        records.read_token_records(spark, output_dir)
    ) == build_expected_rows({1: "a b"}, 70_000)


def test_checksums_are_masked():
    # The CRC-32 of these nine digits is 0xCBF43926.
    assert records.frame_record(b"123456789")[-4:] == struct.pack(
        "<I", (0x724D97E8 + 0xA282EAD8) % 2**32
    )


def test_detects_bit_flip_or_truncation_at_any_byte():
    record = records.frame_record(b"made-up payload")
    assert records.unframe_record(record) == b"made-up payload"
    flipped = [
        record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]
        for i in range(len(record))
    ]
    for corrupted in [*flipped, *(record[:i] for i in range(len(record))), bytes(16)]:
        with pytest.raises(records.CorruptRecordError):
            records.unframe_record(corrupted)


def test_read_fails_on_corrupt_shard_and_write_fails_on_existing_directory(
    spark, tmp_path
):
    output_dir = write_test_records(spark, tmp_path / "out", {1: "a b"})
    [shard] = (tmp_path / "out").glob("*.rec")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="offset 0: the record is not as long"):
        records.read_token_records(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_test_records(spark, output_dir, {1: "a b"})


def test_job_returns_record_metadata_for_every_document(
    spark, sample_dir, sample_texts
):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in build_expected_rows(sample_texts)
    ]
    assert collect_sorted_rows(jobs.token_records(spark, sample_dir)) == expected
