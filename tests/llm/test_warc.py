"""Tests for WARC archive round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from kerbside.llm import jobs, warc_format
from kerbside.llm.warc import read_archives, write_archives
from kerbside.llm.warc_format import CorruptRange, Record, encode_record, scan_records
from kerbside.sources.tables import create_small_dataframe
from kerbside.sqltext import load_sql
from tests.support import assert_matches_sql, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (5, "https://example.org/a?b=c#d", "é" * 50),
    (-3, "https://example.org/\r\nWARC-Type: é", "é" * 50),
    (8, None, "x" * 99),
    (9, "", "x" * 99),
    (10, "https://example.org/", None),
    (11, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 3),
    *((page_id, "https://example.org/hot", "hot " * 30) for page_id in range(20, 50)),
]


def record(record_id, compress, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(
        fields,
        block or b"block %d with WARC/1.1\r\n and \x1f\x8b\x08 in it" % record_id,
        compress,
    )


def recover_records_and_gaps(data):
    """Return the concatenated IDs of valid records and the corrupt byte ranges, asserting that together they cover the file."""
    entries = list(scan_records(pa.BufferReader(data)))
    assert [(entry.start, entry.end) for entry in entries] == list(
        pairwise([0, *(entry.end for entry in entries)])
    )
    assert not data or entries[-1].end == len(data)
    record_ids = [
        entry.fields["warc-record-id"][10:-1]
        for entry in entries
        if isinstance(entry, Record)
    ]
    return "".join(record_ids), [
        entry[:2] for entry in entries if isinstance(entry, CorruptRange)
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_truncation_at_any_byte_loses_only_the_truncated_record(compress):
    first, second, third = (record(record_id, compress) for record_id in (1, 2, 3))
    assert recover_records_and_gaps(first + second + third) == ("123", [])
    for size in range(1, len(second)):
        expected_gaps = [(len(first), len(first) + size)]
        assert recover_records_and_gaps(first + second[:size] + third) == (
            "13",
            expected_gaps,
        )
        assert recover_records_and_gaps(first + second[:size]) == ("1", expected_gaps)


@pytest.mark.parametrize("compress", [True, False])
def test_bit_flip_never_affects_adjacent_records_or_yields_corrupt_content(compress):
    first, second, third = (record(record_id, compress) for record_id in (1, 2, 3))
    blocks = [
        entry.block for entry in scan_records(pa.BufferReader(first + second + third))
    ]
    for i in range(len(second)):
        corrupted = second[:i] + bytes([second[i] ^ 0x04]) + second[i + 1 :]
        actual = [
            getattr(entry, "block", None)
            for entry in scan_records(pa.BufferReader(first + corrupted + third))
        ]
        assert actual in (blocks, [blocks[0], None, blocks[2]])


def test_long_junk_between_plain_and_gzipped_records_is_one_corrupt_range():
    junk = Random(1).randbytes(1_500_000)
    first = record(1, False)
    large_record = record(2, True, block=junk)
    assert recover_records_and_gaps(b"?" + first + junk + large_record) == (
        "12",
        [(0, 1), (1 + len(first), 1 + len(first) + len(junk))],
    )
    assert recover_records_and_gaps(b"") == ("", [])


def test_record_nested_in_valid_record_is_treated_as_content():
    assert recover_records_and_gaps(
        record(1, False, block=record(2, False) + record(3, True))
    ) == ("1", [])


def test_reads_warc_1_0_records_with_folded_headers_and_base32_digests_in_one_gzip_member():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Date: 2010\r\nWARC-Record-ID:\r\n <urn:test:4>"
    legacy_record = (
        header
        + b"\r\nContent-Length: 3\r\nWARC-Block-Digest: sha1:"
        + digest
        + b"\r\n\r\nabc\r\n\r\n"
    )
    assert [
        entry.block
        for entry in scan_records(pa.BufferReader(gzip.compress(legacy_record * 2)))
    ] == [b"abc"] * 2
    assert recover_records_and_gaps(
        legacy_record.replace(b"\nabc", b"\nabd") + legacy_record
    ) == ("4", [(0, len(legacy_record))])


def test_corruption_inside_valid_gzip_member_loses_only_the_corrupt_record():
    first, second, third = (record(record_id, False) for record_id in (1, 2, 3))
    member = gzip.compress(b"?" + first + second[:-9] + third)
    entries = list(scan_records(pa.BufferReader(member)))
    assert [type(entry) for entry in entries] == [
        CorruptRange,
        Record,
        CorruptRange,
        Record,
    ]
    assert {entry[:2] for entry in entries} == {(0, len(member))}
    assert entries[2].problem.endswith(
        f"(inflated bytes {1 + len(first)} to {len(first + second) - 8})"
    )
    unusable_members = gzip.compress(b"") + gzip.compress(second[:-9])
    assert recover_records_and_gaps(unusable_members + third) == (
        "3",
        [(0, len(unusable_members))],
    )


def test_single_member_gzip_archive_is_streamed_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_format, "_SECTION_BYTES", 1 << 20)
    blocks = [Random(i).randbytes(1 + i * 400) for i in range(400)]
    archive = gzip.compress(
        b"".join(
            record(record_id, False, block) for record_id, block in enumerate(blocks)
        ),
        1,
    )
    tracemalloc.start()
    try:
        assert all(
            entry.block == block
            for entry, block in zip(
                scan_records(pa.BufferReader(archive)), blocks, strict=True
            )
        )
        assert tracemalloc.get_traced_memory()[1] < len(archive) / 3
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip(spark, tmp_path, compress):
    output_dir = str(tmp_path / "web 100%")
    write_archives(
        create_small_dataframe(spark, PAGES, PAGE_SCHEMA),
        output_dir,
        compress=compress,
        file_bytes=1000,
    )
    rows_by_id = {
        int(row.record_id[10:-1]): row
        for row in read_archives(spark, output_dir).collect()
    }
    manifest = spark.read.parquet(f"{output_dir}/_manifest/part*").collect()
    assert len(rows_by_id) == len(PAGES) == sum(file.records for file in manifest)
    for page_id, _, html in PAGES:
        original = (
            rows_by_id[int(rows_by_id[page_id].refers_to[10:-1])]
            if rows_by_id[page_id].refers_to
            else rows_by_id[page_id]
        )
        assert original.payload == (html or "").encode()
    assert [rows_by_id[page_id].record_type for page_id in (-3, 5, 8, 9)] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert (rows_by_id[5].payload, rows_by_id[5].payload_bytes, rows_by_id[5].url) == (
        b"",
        100,
        PAGES[0][1],
    )
    assert (rows_by_id[-3].url, rows_by_id[8].url) == (
        "https://example.org/%0D%0AWARC-Type:%20%C3%A9",
        "urn:page:8",
    )


def test_corrupt_ranges_are_reported_alongside_valid_records(spark, tmp_path):
    first, second, third = (record(record_id, True) for record_id in (1, 2, 3))
    (tmp_path / "a.warc.gz").write_bytes(first + second[:-8] + bytes(8) + third)
    actual = collect_sorted_rows(
        read_archives(spark, str(tmp_path)), "offset", "size", "problem", "record_id"
    )
    assert actual == [
        (0, len(first), None, "<urn:test:1>"),
        (len(first), len(second), "gzip member is corrupt", None),
        (len(first + second), len(third), None, "<urn:test:3>"),
    ]


def test_job_matches_reference_sql(spark, tmp_path, sample_dir):
    create_small_dataframe(spark, PAGES, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for data_dir in (str(tmp_path), sample_dir):
        assert_matches_sql(
            jobs.archived_pages(spark, data_dir),
            load_sql("kerbside.llm", "archived_pages"),
            data_dir,
        )
