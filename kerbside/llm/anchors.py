"""Minimizer-based text segmentation: identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimizer, the fixed-length substring with the smallest hash (Schleimer et al., 2003).
It depends only on the window's bytes. Adjacent windows usually share an anchor, and each such run forms a segment.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from kerbside.llm.arrays import splitmix64

_SLICE_WINDOWS = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays holding each segment's start offset, window count and anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Segments:
        return Segments(*(values[indexer] for values in self))


def find_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Segment the texts delimited by ``offsets``. Every window within a single text belongs to exactly one segment."""
    anchor_bytes = (3 * window + 7) // 8
    # Also split segments where windows start to overlap the next text, and at the start of that text.
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _SLICE_WINDOWS + window - 1], anchor_bytes
        )
        anchor_indices = _sliding_argmin(hashes, window - anchor_bytes + 1)
        is_start = np.append(True, anchor_indices[1:] != anchor_indices[:-1])
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(is_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        chunks.append(
            (
                chunk_start + starts,
                np.diff(starts, append=len(is_start)),
                splitmix64(hashes[anchor_indices[starts]]),
            )
        )
    segments = Segments(*map(np.concatenate, zip(*chunks)))
    return segments.take(
        segments.starts + window
        <= offsets[np.searchsorted(offsets, segments.starts, "right")]
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every substring of ``length`` bytes."""
    powers, inverse_powers = _hash_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(prefix_sums) - length
    ]


@cache
def _hash_base_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)
