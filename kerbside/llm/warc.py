"""Write web pages to WARC archives and read them back, recovering valid records from corrupt files."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.documents import deduplicate_by_key
from kerbside.llm.storage import create_output_folder, open_file, published
from kerbside.llm.tasks import Batches, map_batches, get_shuffle_partitions
from kerbside.llm.warc_format import (
    BLANK_LINE,
    CorruptRange,
    Record,
    encode_record,
    scan_records,
)
from kerbside.operators.joins import salted_join
from kerbside.workspace import materialize

_log = logging.getLogger(__name__)

_ENTRY_SCHEMA = """path string, offset long, size long, problem string, record_type string, record_id string,
    refers_to string, url string, date string, payload binary, payload_bytes long, payload_digest string"""
_BATCH_BYTES = 4 << 20

# Standard WARC profile for revisit records whose payload digest matches that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE)

PAGE_ID_PATTERN = r"^<urn:page:(-?\d+)>$"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compress: bool = True,
    file_bytes: int = 256 << 20,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory on shared storage.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the lowest ID is written as a
    response record and the rest as revisit records that refer to it. Record IDs have the form ``<urn:page:ID>``.
    Output rolls over to a new file after ``file_bytes``. The ``_manifest`` Parquet table lists the files and is
    complete only once they have all been written.

    Null HTML becomes an empty payload, and a page is never split across records. A null or empty URL becomes
    ``urn:page:ID``, and invalid URL characters are percent-encoded. Rows with a null ID are dropped, the rest are
    deduplicated by ID, and extra columns are ignored. Empty input produces no archive files.
    """
    spark = pages.sparkSession
    output_uri = create_output_folder(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    pages = deduplicate_by_key(
        pages.select(F.col("page_id").cast("long"), "url", payload),
        "page_id",
        "payload",
    )

    def write_files(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (_encode_page_record(page, date, compress) for page in rows)
        for file_index, first_record in enumerate(records):
            name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc{'.gz' if compress else ''}"
            with published(f"{output_uri}/{name}") as file:
                count, size = 1, file.write(first_record)
                while size < file_bytes and (record := next(records, None)):
                    count, size = count + 1, size + file.write(record)
            yield pa.record_batch({"name": [name], "records": [count], "size": [size]})

    # Partition and sort by ID so that a retried task writes the same files and the join needs no extra shuffle.
    partitioned = pages.repartition(get_shuffle_partitions(spark), "page_id")
    joined = partitioned.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).sortWithinPartitions("page_id")
    map_batches(
        joined, write_files, "name string, records long, size long"
    ).write.parquet(f"{output_dir}/_manifest")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its ``original``, the lowest ID with the same payload. Payloads are not shuffled."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", F.sha2("payload", 256).alias("digest")),
        "payload-digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = salted_join(digests, originals.where("pages > 1"), ["digest"])
    return duplicates.where("page_id > original").select("page_id", "original")


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", _URL_PUNCTUATION
        ),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{page['original']}>",
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return encode_record(
        fields, http_header + BLANK_LINE + (b"" if is_revisit else payload), compress
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid records and corrupt byte ranges from a WARC file, directory or glob.

    Files may be uncompressed, gzipped per record or gzipped as a whole. Every input byte is covered by a row,
    identified by ``path``, ``offset`` and ``size``. A row with a ``problem`` is a quarantined corrupt range, which is
    also logged. All other rows are valid records, with ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``date`` and the ``payload`` without any HTTP header. ``payload_bytes`` and ``payload_digest`` describe the full
    payload. They are computed from it, except for revisit records, where they come from the headers.

    Each task streams one file at a time, record by record. Empty files and directories produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_files(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for row in _read_archive_entries(unquote(uri)):
                rows.append(row)
                buffered_bytes += sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, (str, bytes))
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark lists the files and partitions them by size. The content column is pruned, so it does not load them.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    return map_batches(files, read_files, _ENTRY_SCHEMA)


def _read_archive_entries(uri: str) -> Iterator[dict]:
    with open_file(uri) as file:
        for entry in scan_records(file):
            location = {
                "path": uri,
                "offset": entry.start,
                "size": entry.end - entry.start,
            }
            if isinstance(entry, CorruptRange):
                _log.warning("%s: bytes %d to %d are quarantined: %s", uri, *entry)
                yield location | {"problem": entry.problem}
            else:
                yield location | _record_to_row(entry)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        size = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest")
    else:
        size = len(payload)
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
