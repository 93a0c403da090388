"""Word shingle sets ordered by ascending document frequency, and pairwise Jaccard similarity checks."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from kerbside.llm.arrays import lengths_to_offsets, find_run_starts
from kerbside.llm.blocks import CountLookup

ORDERED_SET_SCHEMA = (
    "doc_id long, size long, digest binary, tokens binary, prefix array<long>"
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A token packs the bit length of a shingle's document frequency above its hash, so rare shingles sort first.
_HASH_BITS = 57
_SUFFIX_FILTER_DEPTH = 2


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """Return the distinct shingle hashes after ASCII lowercasing. Too few words, if any, form a single shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingle_size = min(words_per_shingle, len(word_hashes)) or 1
    num_shingles = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_shingles]
    hashes.sort()
    return hashes[find_run_starts(hashes)]


def block_shingles(
    block: pa.Table, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of a block's documents, and the offsets that delimit them."""
    shingle_sets = [
        shingle_hashes(text, words_per_shingle) for text in block["data"].to_pylist()
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(hashes) for hashes in shingle_sets]
    )


def ordered_sets(
    block: pa.Table, count_of: CountLookup, words_per_shingle: int, threshold: Fraction
) -> pa.Table:
    """Return each document's shingle set ``size``, its shared ``tokens`` (rarest first) and its ``prefix`` tokens.

    Shingles unique to a document sort first. They cannot match, so they are counted but not stored. A document whose
    prefix contains only unique shingles has no candidate match, and its ``tokens`` are null. A document with no unique
    shingles may have an exact duplicate, so it gets a ``digest``.
    """
    hashes, offsets = block_shingles(block, words_per_shingle)
    freq_bit_lengths = np.frexp(count_of(hashes))[1].astype(np.int64)
    is_shared = freq_bit_lengths > 1
    tokens = (
        freq_bit_lengths << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    )[is_shared]
    sizes = np.diff(offsets)
    digests = []
    serialized_sets = []
    prefixes = []
    for size, (start, end) in zip(
        sizes.tolist(), pairwise(lengths_to_offsets(is_shared)[offsets].tolist())
    ):
        shingle_set = OrderedSet(size, np.sort(tokens[start:end]))
        prefix = shingle_set.prefix(threshold)
        serialized_sets.append(shingle_set.tokens.tobytes() if len(prefix) else None)
        digests.append(
            xxh3_128_digest(serialized_sets[-1]) if 0 < size == end - start else None
        )
        prefixes.append(prefix)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(serialized_sets, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


class OrderedSet(NamedTuple):
    """An ordered set of ``size`` shingles, of which only the trailing shared ones are stored as sorted ``tokens``."""

    size: int
    tokens: np.ndarray

    def prefix(self, threshold: Fraction) -> np.ndarray:
        """Return the prefix-filter tokens. Any set that meets ``threshold`` must have one of them in its own prefix."""
        min_overlap = -(-self.size * threshold.numerator // threshold.denominator)
        return self.tokens[: max(len(self.tokens) - min_overlap + 1, 0)]

    def is_similar(self, other: OrderedSet, threshold: Fraction) -> bool:
        """Check the Jaccard threshold: count prefix overlap, apply the suffix filter, then intersect the suffixes."""
        min_overlap = -(
            -(self.size + other.size)
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        boundary = min(self.prefix(threshold)[-1], other.prefix(threshold)[-1])
        self_end = self.tokens.searchsorted(boundary, "right")
        other_end = other.tokens.searchsorted(boundary, "right")
        min_overlap -= _intersection_size(
            self.tokens[:self_end], other.tokens[:other_end]
        )
        suffixes = self.tokens[self_end:], other.tokens[other_end:]
        return (
            overlap_bound(*suffixes, _SUFFIX_FILTER_DEPTH) >= min_overlap
            and _intersection_size(*suffixes) >= min_overlap
        )


def overlap_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Return the suffix filter's overlap bound: split both sorted sets at a pivot and sum each side's smaller size."""
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    middle = len(b) // 2
    split_idx = a.searchsorted(b[middle])
    found = int(split_idx < len(a) and a[split_idx] == b[middle])
    left = (a[:split_idx], b[:middle])
    right = (a[split_idx + found :], b[middle + 1 :])
    return overlap_bound(*left, depth - 1) + found + overlap_bound(*right, depth - 1)


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return (
        np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b) if len(a) else 0
    )
