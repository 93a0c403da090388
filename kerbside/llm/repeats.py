"""Exact substring deduplication using suffix arrays and longest previous factors, keeping the first occurrence.

A *window* is a substring of the minimum length that counts as a repeat. Suffixes that match for that length share an
anchor (:mod:`kerbside.llm.anchors`), so the corpus's suffix array can be split into independent partitions:

1. Anchors are counted across the corpus. A suffix whose anchor occurs only once cannot have a match.
2. The remaining segments are shuffled by anchor. Each task sorts their suffixes, and a window is a repeat if its
   longest previous factor is at least as long as the window.
3. Frequent anchors are salted to spread their segments over several groups. The first occurrences from each group are
   compared in a second pass, shuffled by window content. Very large corpora are salted again and need a third pass.
4. The repeats are joined back to their documents and removed.

Hashes are only used for partitioning. Every match is verified on the bytes, so the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from kerbside.llm.anchors import find_segments
from kerbside.llm.arrays import to_byte_buffer, find_run_starts, splitmix64, spans
from kerbside.llm.blocks import Blocks, CountLookup
from kerbside.llm.documents import get_document_texts
from kerbside.llm.suffixes import longest_previous_factors, suffix_array
from kerbside.llm.tasks import Batches, map_batches, rebatch_by_key

# A run of consecutive windows. If ``data`` is set, it is a candidate to check within its ``key`` group, one of
# ``groups`` salted groups that may hold copies of its windows. If ``data`` is null, it is a confirmed repeat.
_RUN_SCHEMA = (
    "key long, groups long, doc_id long, start long, windows long, data binary"
)
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_TYPICAL_WINDOWS_PER_SEGMENT = 32
_SEGMENTS_PER_SORT = 1024
_SEGMENTS_PER_BATCH = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, group_size: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches may overlap, never
    cross documents, and are computed on the original input. Returns one row per document: ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte ranges (``start``, ``end``) and the ``kept`` bytes. A removal may split a multi-byte
    character. ``group_size`` is the segment count above which an anchor is salted; it does not affect the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Among duplicate texts, the first
    is kept. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if min(window, group_size) < 1:
        raise ValueError("the window and the group size must be positive")
    blocks = Blocks.of(get_document_texts(docs))
    runs_df = blocks.map_with_counts(
        lambda block: find_segments(*to_byte_buffer(block["data"]), window).anchors,
        partial(_find_shared_segments, window=window, group_size=group_size),
        _RUN_SCHEMA,
    )
    windows_per_group = group_size * _TYPICAL_WINDOWS_PER_SEGMENT
    # With this few groups, a single pass can merge them even if all segments share one anchor.
    two_passes_suffice = blocks.size / windows_per_group <= windows_per_group
    for fan_in in (
        [None, None] if two_passes_suffice else [windows_per_group, None, None]
    ):
        partitioned_df = runs_df.repartition("key").sortWithinPartitions("key")
        runs_df = map_batches(
            partitioned_df,
            partial(_detect_repeats, window=window, fan_in=fan_in),
            _RUN_SCHEMA,
        )
    repeats_df = runs_df.select(blocks.block_of("doc_id"), "doc_id", "start", "windows")
    return blocks.map_with(
        repeats_df, partial(_remove_repeated_ranges, window=window), _CLEANED_SCHEMA
    )


def _find_shared_segments(
    block: pa.Table, count_of: CountLookup, window: int, group_size: int
) -> pa.Table:
    """Return the block's segments whose anchor occurs more than once in the corpus."""
    data, offsets = to_byte_buffer(block["data"])
    segments = find_segments(data, offsets, window)
    batches = []
    for batch_start in range(0, len(segments.starts) or 1, _SEGMENTS_PER_BATCH):
        segment_batch = segments.take(
            slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
        )
        counts = count_of(segment_batch.anchors)
        positions, window_counts, anchors = segment_batch.take(counts > 1)
        group_counts = -(-counts[counts > 1] // group_size)
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        doc_ids = block["doc_id"].to_numpy()[doc_indices]
        starts = positions - offsets[doc_indices]
        texts = _extract_substrings(data, positions, window_counts + window - 1)
        batches += _combine_runs(
            anchors, group_counts, doc_ids, starts, window_counts, texts
        )
    return pa.Table.from_batches(batches)


def _detect_repeats(batches: Batches, window: int, fan_in: int | None) -> Batches:
    """Sort the suffixes of complete groups, and yield confirmed repeats plus the unresolved windows of salted groups.

    Unresolved windows are rekeyed so that the next pass merges ``fan_in`` groups, or all groups if it is ``None``.
    """
    for runs in rebatch_by_key(batches, "key", _SEGMENTS_PER_SORT):
        yield runs.filter(runs["data"].is_null())
        segments = runs.drop_null().sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        if not segments.num_rows:
            continue
        text, offsets = to_byte_buffer(segments["data"])
        window_counts = segments["windows"].to_numpy()
        positions = spans(offsets[:-1], window_counts)
        is_repeat = (
            longest_previous_factors(
                *suffix_array(text, positions, window), at_least=window
            )
            > 0
        )

        doc_ids = np.repeat(segments["doc_id"].to_numpy(), window_counts)
        starts = spans(segments["start"].to_numpy(), window_counts)
        ones = np.ones_like(starts)
        yield _merge_adjacent_repeats(
            doc_ids[is_repeat], starts[is_repeat], ones[is_repeat]
        )
        group_counts = np.repeat(segments["groups"].to_numpy(), window_counts)
        unresolved = ~is_repeat & (group_counts > 1)
        if unresolved.any():
            texts = _extract_substrings(text, positions[unresolved], window)
            hashes = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64)
            next_group_counts = (
                -(-group_counts[unresolved] // fan_in) if fan_in else ones[unresolved]
            )
            yield from _combine_runs(
                hashes,
                next_group_counts,
                doc_ids[unresolved],
                starts[unresolved],
                ones[unresolved],
                texts,
            )


def _combine_runs(
    hashes: np.ndarray,
    group_counts: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    texts: list,
) -> list[pa.RecordBatch]:
    """Combine corpus-ordered runs map-side before the shuffle. Only the first of identical runs keeps its bytes."""
    encoded = pa.array(texts, pa.binary()).dictionary_encode()
    first = find_run_starts(np.maximum.accumulate(encoded.indices.to_numpy()))
    duplicates = np.delete(np.arange(len(texts)), first)
    salted_keys = hashes + _hash_positions(doc_ids, starts) % group_counts.astype(
        np.uint64
    )
    return [
        _build_run_batch(
            salted_keys[first],
            group_counts[first],
            doc_ids[first],
            starts[first],
            window_counts[first],
            encoded.dictionary,
        ),
        _merge_adjacent_repeats(
            doc_ids[duplicates], starts[duplicates], window_counts[duplicates]
        ),
    ]


def _merge_adjacent_repeats(
    doc_ids: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent runs of confirmed repeats. The input must be in corpus order."""
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (
        starts[1:] != (starts + window_counts)[:-1]
    )
    doc_ids = doc_ids[is_start]
    starts = starts[is_start]
    window_counts = np.add.reduceat(window_counts, np.flatnonzero(is_start))
    null_data = pa.nulls(len(starts), pa.binary())
    return _build_run_batch(
        _hash_positions(doc_ids, starts),
        np.ones_like(starts),
        doc_ids,
        starts,
        window_counts,
        null_data,
    )


def _build_run_batch(
    keys: np.ndarray, *columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [keys.view(np.int64), *columns],
        ["key", "groups", "doc_id", "start", "windows", "data"],
    )


def _hash_positions(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(doc_ids) + starts.astype(np.uint64))


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    content = data.tobytes()
    return [
        content[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]


def _remove_repeated_ranges(
    block: pa.Table, repeats: pa.Table, window: int
) -> pa.Table:
    """Merge a block's repeats into maximal byte ranges and remove them from its documents."""
    data, offsets = to_byte_buffer(block["data"])
    repeats = repeats.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_indices = np.searchsorted(
        block["doc_id"].to_numpy(), repeats["doc_id"].to_numpy()
    )
    starts = offsets[doc_indices] + repeats["start"].to_numpy()
    max_ends = np.maximum.accumulate(
        starts + repeats["windows"].to_numpy() + window - 1
    )
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (doc_indices[1:] != doc_indices[:-1]) | (starts[1:] > max_ends[:-1])
    doc_indices = doc_indices[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]

    span_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)]
    range_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    kept_offsets = offsets - np.append(0, np.cumsum(ends - starts))[range_offsets]
    ranges = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(range_offsets.astype(np.int32), ranges),
            "kept": pa.array(
                _extract_substrings(
                    kept_bytes, kept_offsets[:-1], np.diff(kept_offsets)
                ),
                pa.binary(),
            ),
        }
    )
