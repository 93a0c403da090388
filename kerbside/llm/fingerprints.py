"""Document fingerprints based on content-defined chunking.

A rolling gear hash determines chunk boundaries, so an edit or a shift changes only the chunks that it touches.
Chunking is normalised as in FastCDC (Xia et al., 2016): a strict boundary condition applies before the target size and
a loose one after it, which narrows the chunk size distribution.

A fingerprint is the sorted, space-separated set of a text's chunks. Each chunk is encoded as its 16-digit hex digest
followed by its length in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from kerbside.llm.arrays import to_byte_buffer, splitmix64
from kerbside.llm.tasks import prepare_workers

_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_HASH_BITS = 16
_DIGEST_DIGITS = 16
_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum (``least``), target (``usual``) and maximum (``most``) chunk sizes in bytes.

    Boundaries are ``2 ** level`` times less likely before the target size, and that much more likely after it.
    """

    least: int = 16
    usual: int = 64
    most: int = 256
    level: int = 1

    def __post_init__(self):
        # The minimum size must cover the hash window, so a boundary never depends on bytes before the chunk's start.
        if (
            not _HASH_BITS <= self.least <= self.usual <= self.most
            or self.usual << self.level > 1 << _HASH_BITS
        ):
            raise ValueError(
                f"sizes must ascend from {_HASH_BITS}, with usual * 2 ** level at most {1 << _HASH_BITS}"
            )

    def chunks(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the ordered list of chunks for each text."""
        data, offsets = to_byte_buffer(texts.fill_null(""))
        hashes = _gear_hashes(data)
        threshold = (1 << _HASH_BITS) // self.usual
        strict = (hashes < threshold >> self.level).tobytes()
        loose = (hashes < threshold << self.level).tobytes()
        content = data.tobytes()
        min_size = self.least
        target_size = self.usual
        max_size = self.most
        for start, stop in pairwise(offsets.tolist()):
            chunks = []
            while start < stop:
                end = (
                    strict.find(1, start + min_size - 1, start + target_size) + 1
                    or loose.find(1, start + target_size, start + max_size) + 1
                    or start + max_size
                )
                chunks.append(content[start : end if end < stop else stop])
                start = end
            yield chunks


def fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Compute a deterministic fingerprint of the full, untruncated text. Null and empty texts return ``""``."""
    prepare_workers(SparkSession.active())

    def fingerprints(texts: pa.Array) -> pa.Array:
        chunk_sets = (
            {f"{xxh3_64_hexdigest(chunk)}{len(chunk)}" for chunk in chunks}
            for chunks in config.chunks(texts)
        )
        return pa.array(
            [" ".join(sorted(entries)) for entries in chunk_sets], pa.string()
        )

    return F.arrow_udf(fingerprints, "string")(text)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction (0 to 1) of distinct chunks in fingerprint ``query`` found in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty and 0 otherwise. A null fingerprint is treated as empty.
    """
    query_chunks = _parse_fingerprint(query)
    ref_chunks = _parse_fingerprint(reference)
    ratio = F.try_divide(
        _sum_chunk_bytes(F.array_intersect(query_chunks, ref_chunks)),
        _sum_chunk_bytes(query_chunks),
    )
    return F.coalesce(ratio, (F.size(ref_chunks) == 0).cast("double"))


def _parse_fingerprint(encoded: Column | str) -> Column:
    return F.array_remove(F.split(F.coalesce(encoded, F.lit("")), " "), "")


def _sum_chunk_bytes(entries: Column) -> Column:
    length_pos = F.lit(_DIGEST_DIGITS + 1)
    return F.aggregate(
        entries,
        F.lit(0),
        lambda acc, entry: acc + F.substr(entry, length_pos).cast("int"),
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, using sums over windows of doubling width."""
    hashes = np.empty(len(data), np.uint16)
    for start in range(0, len(data), _SLICE_BYTES):
        overlap = min(start, _HASH_BITS)
        sums = _GEAR_TABLE.take(data[start - overlap : start + _SLICE_BYTES])
        for width in (1, 2, 4, 8):
            sums[width:] += sums[:-width] << width
        hashes[start : start + _SLICE_BYTES] = sums[overlap:]
    return hashes
