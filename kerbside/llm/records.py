"""Token ids stored as length-delimited binary records, with an offset index for random access.

A folder contains the shards ``tokens-NNNNNN.rec`` and the Parquet table ``index``. All numbers are little-endian::

    record  = uint64 length, uint32 checksum of the length, payload, uint32 checksum of the payload
    payload = int64 doc_id, uint8 bytes per id (2 or 4), ids

Checksums are CRC-32, masked by a rotation and an addition so that all-zero data or data with embedded CRCs does not
pass validation by accident. The index is written after the shards, so a folder with an index is complete.
"""

from __future__ import annotations

import struct
import zlib
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.files import FileSystem
from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.documents import get_document_texts
from kerbside.llm.storage import create_output_folder, open_file, published
from kerbside.llm.tasks import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    split_batches_by_size,
)
from kerbside.llm.tokens import SLICE_BYTES, BroadcastTokenizer
from kerbside.workspace import materialize

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<qB")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = (
    "doc_id long, shard long, offset long, size long, start long, n_tokens long"
)


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not match the record that was written there."""


def frame_record(payload: bytes) -> bytes:
    """Frame ``payload`` with a length prefix and checksums."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate the length and both checksums of exactly one record, and return its payload."""
    length = record[: _LENGTH.size]
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if record[_LENGTH.size : _HEADER_BYTES] != _masked_checksum(length):
        raise CorruptRecordError("the length does not match its checksum")
    if len(record) != _HEADER_BYTES + _LENGTH.unpack(length)[0] + _CHECKSUM.size:
        raise CorruptRecordError("the record is not as long as it says")
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise CorruptRecordError("the payload does not match its checksum")
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize each document, append ``eos_id``, and write one record per document to a new folder on shared storage.

    Shards and their records are sorted by ``doc_id``. A null or empty text produces only the EOS token, duplicate texts
    each get a record, and long texts are never split. Rows with a null id are dropped and the rest are deduplicated by
    id. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer.read(spark, tokenizer_path)
    folder_uri = create_output_folder(spark, folder)

    def write_shard(batches: Batches) -> Batches:
        slices = split_batches_by_size(batches, "text", SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        encoder = tokenizer.encoder()
        shard = TaskContext.get().partitionId()
        bytes_per_token = 2 if max(encoder.vocabulary_size - 1, eos_id) < 1 << 16 else 4
        bytes_written = tokens_written = 0
        with published(_shard_path(folder_uri, shard)) as file:
            for batch in chain([first_batch], slices):
                token_ids, token_offsets = encoder.encode(batch["text"], eos_id)
                sizes = [
                    file.write(
                        _encode_record(doc_id, token_ids[start:end], bytes_per_token)
                    )
                    for doc_id, (start, end) in zip(
                        batch["doc_id"].to_pylist(), pairwise(token_offsets)
                    )
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": [shard] * len(sizes),
                        "offset": bytes_written + lengths_to_offsets(sizes)[:-1],
                        "size": sizes,
                        "start": tokens_written + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )
                bytes_written, tokens_written = bytes_written + sum(
                    sizes
                ), tokens_written + len(token_ids)

    sorted_df = (
        get_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    index_df = materialize(
        map_batches(sorted_df, write_shard, _INDEX_SCHEMA), "token-index"
    )
    _add_global_token_offsets(index_df).write.parquet(f"{folder}/index")


def _encode_record(doc_id: int, token_ids: np.ndarray, bytes_per_token: int) -> bytes:
    return frame_record(
        _PAYLOAD_HEADER.pack(doc_id, bytes_per_token)
        + token_ids.astype(f"<u{bytes_per_token}").tobytes()
    )


def _add_global_token_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The window and broadcast hold only one row per shuffle partition."""
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = index_df.groupBy("shard").agg(
        F.coalesce(F.sum(F.sum("n_tokens")).over(preceding), F.lit(0)).alias("before")
    )
    joined_df = index_df.join(F.broadcast(offsets_df), "shard")
    return joined_df.withColumn("start", F.expr("start + before")).select(
        index_df.columns
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``doc_id``, ``shard``, ``offset`` and ``size`` in bytes, ``start`` and ``n_tokens`` in tokens."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32).

    Records are returned in stored order, or in a random order determined by ``shuffle_seed``. Only the index is
    shuffled; each record is fetched by offset. A record that fails validation raises :class:`CorruptRecordError`.
    """
    folder_uri = FileSystem(spark, folder).address(folder)

    def fetch_records(batches: Batches) -> Batches:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for shard, shard_entries in groupby(entries, itemgetter("shard")):
            with open_file(_shard_path(folder_uri, shard)) as file:
                for entry in shard_entries:
                    rows.append(_read_record(file, entry))
                    if (
                        buffered_bytes := buffered_bytes + entry["size"]
                    ) >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [F.xxhash64("doc_id", F.lit(shuffle_seed)), "start"]
    )
    index_df = (
        read_index(spark, folder)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(
        index_df,
        fetch_records,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _read_record(file: pa.NativeFile, entry: dict) -> dict:
    try:
        payload = unframe_record(file.read_at(entry["size"], entry["offset"]))
        doc_id, bytes_per_token = _PAYLOAD_HEADER.unpack_from(payload)
        if doc_id != entry["doc_id"]:
            raise CorruptRecordError(f"it holds document {doc_id}")
    except CorruptRecordError as error:
        raise CorruptRecordError(
            f"shard {entry['shard']}, offset {entry['offset']}: {error}"
        ) from None
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_PAYLOAD_HEADER.size
    ).astype("<u4")
    return {
        "doc_id": doc_id,
        "start": entry["start"],
        "n_tokens": len(token_ids),
        "token_ids": token_ids.tobytes(),
    }


def _shard_path(folder_uri: str, shard: int) -> str:
    return f"{folder_uri}/tokens-{shard:06d}.rec"
