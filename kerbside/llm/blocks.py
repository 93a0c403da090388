"""Partition documents into blocks of a few megabytes and compute corpus-wide counts of their keys.

A corpus has about as many n-grams as words, and most occur once, so shuffling one row per n-gram would move several
times the corpus size. Instead, each block pre-aggregates its keys, shuffles the partial counts to buckets in packed
rows, and receives totals for keys that occur more than once. Even a key in every document yields one entry per block.

The number of buckets equals the number of blocks. With very many blocks, a packed row would hold only one key, so tree
aggregation is used: each intermediate relay merges a range of buckets for a range of blocks. The counts are identical.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import value_counts, to_byte_buffer, find_run_starts
from kerbside.llm.tasks import prepare_workers

CountLookup = Callable[[np.ndarray], np.ndarray]

BLOCK_BYTES = 4 << 20
MAX_BLOCKS_WITHOUT_RELAYS = 1 << 14

_MIN_BLOCK_BYTES = 64 << 10
_BLOCKS_PER_CORE = 4
_ROW_BYTES = 64
_SLOTS_PER_BUCKET = 1 << 32

# Partial counts from one ``block`` (or relay) for one partition (``part``) of the hash slots.
_PARTIAL_COUNTS_SCHEMA = "block int, part int, slots binary, counts binary"


@dataclass(frozen=True)
class Blocks:
    """A corpus of ``size`` bytes in ``count`` blocks. ``rows`` has ``block``, ``doc_id`` and ``data`` (UTF-8 text).

    Each block is sorted by id before it is passed to a task, so task retries produce exactly the same rows.
    """

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> Blocks:
        """Hash-partition documents by id, choosing the number of blocks from the corpus size."""
        spark = docs.sparkSession
        prepare_workers(spark)
        total_bytes = (
            docs.select(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        min_parallel_blocks = min(
            _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism,
            total_bytes // _MIN_BLOCK_BYTES,
        )
        count = max(math.ceil(total_bytes / BLOCK_BYTES), min_parallel_blocks, 1)
        data = F.col("text").cast("binary").alias("data")
        return cls(
            docs.select(_assign_block("doc_id", count), "doc_id", data),
            count,
            total_bytes,
        )

    def block_of(self, doc_id: str) -> Column:
        """Return the ``block`` expression for the given document id column."""
        return _assign_block(doc_id, self.count)

    def map_with(
        self,
        notes: DataFrame,
        task: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``notes`` by ``block`` and apply ``task`` to each group."""
        cogrouped = self.rows.groupBy("block").cogroup(notes.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_input: task(block.sort_by("doc_id"), side_input), schema
        )

    def map_with_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        task: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``task`` to each block, passing a lookup function for the corpus-wide counts of its keys.

        ``extract_keys`` returns a block's keys as unsigned 64-bit hashes. Keys are counted in hash slots whose number
        scales with the corpus, so the collision rate stays at about 1 in 10,000. Counts are never underestimated, and
        every block sees the same count for a given key.
        """
        num_slots = self.count * _SLOTS_PER_BUCKET
        fan_in = (
            math.isqrt(self.count) + 1 if self.count > MAX_BLOCKS_WITHOUT_RELAYS else 1
        )
        codec = _SlotCountCodec(fan_in * _SLOTS_PER_BUCKET)

        def count_block_keys(block: pa.Table) -> pa.Table:
            return codec.pack(
                block["block"][0].as_py(),
                *value_counts(extract_keys(block.sort_by("doc_id")) % num_slots),
            )

        def apply_task(block: pa.Table, totals: pa.Table) -> pa.Table:
            lookup_totals = codec.lookup(totals)
            return task(block, lambda keys: lookup_totals(keys % num_slots))

        partial_counts = self.rows.groupBy("block").applyInArrow(
            count_block_keys, _PARTIAL_COUNTS_SCHEMA
        )
        return self.map_with(
            (
                _aggregate_counts(partial_counts)
                if fan_in == 1
                else _tree_aggregate_counts(partial_counts, fan_in)
            ),
            apply_task,
            schema,
        )


def _assign_block(doc_id: str, count: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(count)).cast("int").alias("block")


def _aggregate_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts per bucket and return, for each source, the totals of its slots that occur more than once."""
    codec = _SlotCountCodec(_SLOTS_PER_BUCKET)

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        source_ids, slots, counts = codec.unpack(rows)
        _, inverse = np.unique(slots, return_inverse=True)
        return codec.pack_repeated(
            source_ids, slots, np.bincount(inverse, counts)[inverse]
        )

    return partial_counts.groupBy("part").applyInArrow(
        aggregate_bucket, _PARTIAL_COUNTS_SCHEMA
    )


def _tree_aggregate_counts(partial_counts: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate like :func:`_aggregate_counts`, via relays that each merge ``fan_in`` buckets of ``fan_in`` blocks."""
    relay_codec = _SlotCountCodec(fan_in * _SLOTS_PER_BUCKET)
    bucket_codec = _SlotCountCodec(_SLOTS_PER_BUCKET)

    def merge_counts(rows: pa.Table) -> pa.Table:
        _, slots, counts = relay_codec.unpack(rows)
        unique_slots, inverse = np.unique(slots, return_inverse=True)
        return bucket_codec.pack(
            rows["relay"][0].as_py(), unique_slots, np.bincount(inverse, counts)
        )

    def distribute_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        source_ids, slots, _ = relay_codec.unpack(rows)
        return relay_codec.pack_repeated(
            source_ids, slots, bucket_codec.lookup(totals)(slots)
        )

    relay_groups = partial_counts.withColumn(
        "relay", F.expr(f"block - block % {fan_in} + part")
    ).groupBy("relay")
    totals = _aggregate_counts(
        relay_groups.applyInArrow(merge_counts, _PARTIAL_COUNTS_SCHEMA)
    )
    return relay_groups.cogroup(totals.groupBy("block")).applyInArrow(
        distribute_totals, _PARTIAL_COUNTS_SCHEMA
    )


@dataclass(frozen=True)
class _SlotCountCodec:
    """Binary codec for counts in partitions of ``width`` slots. Counts are 4-byte floats, which avoids overflow."""

    width: int

    @property
    def _slot_type(self) -> np.dtype:
        return np.dtype("<u4" if self.width <= _SLOTS_PER_BUCKET else "<u8")

    def pack(
        self, source_ids: np.ndarray | int, slots: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Encode each run of entries with the same source (block or relay) and partition as one row."""
        source_ids = np.broadcast_to(source_ids, len(slots)).astype(np.int64)
        partition_ids = (slots // self.width).astype(np.int32)
        starts = find_run_starts(source_ids << 32 | partition_ids)

        def to_binary_array(values: np.ndarray) -> pa.Array:
            offsets = (values.itemsize * np.append(starts, len(slots))).astype(np.int32)
            return pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(offsets), pa.py_buffer(values)],
            )

        packed = {
            "slots": to_binary_array((slots % self.width).astype(self._slot_type)),
            "counts": to_binary_array(counts.astype("<f4")),
        }
        return pa.table(
            {
                "block": source_ids[starts].astype(np.int32),
                "part": partition_ids[starts],
                **packed,
            }
        )

    def pack_repeated(
        self, source_ids: np.ndarray, slots: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        is_repeated = totals > 1
        return self.pack(
            source_ids[is_repeated], slots[is_repeated], totals[is_repeated]
        )

    def unpack(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode packed rows into the source id, slot and count of every entry."""
        slot_bytes, offsets = to_byte_buffer(rows["slots"])
        entries_per_row = np.diff(offsets) // self._slot_type.itemsize
        partition_starts = rows["part"].to_numpy().astype(np.uint64) * self.width
        slots = np.repeat(partition_starts, entries_per_row) + slot_bytes.view(
            self._slot_type
        )
        return (
            np.repeat(rows["block"].to_numpy(), entries_per_row),
            slots,
            to_byte_buffer(rows["counts"])[0].view("<f4"),
        )

    def lookup(self, totals: pa.Table) -> CountLookup:
        """Build a slot-to-count lookup from the totals for one source. Missing slots default to a count of 1."""
        _, known_slots, counts = self.unpack(totals.sort_by("part"))
        known_slots, counts = np.append(known_slots, ~np.uint64(0)), np.append(
            counts, 1
        ).astype(np.int64)

        def lookup_totals(slots: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(known_slots, slots)
            return np.where(known_slots[indices] == slots, counts[indices], 1)

        return lookup_totals
