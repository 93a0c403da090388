"""Packing documents into training sequences of several context sizes.

Each task tokenizes its documents in stored order and packs them one pool at a time, so no tokens are shuffled and the
stored mix of sources is preserved in every pool. Within a pool:

1. Documents are split into pieces no longer than the longest window, and assigned to the smallest tier that fits them.
2. Tiers are processed from longest to shortest. Each packs its own pieces, largest first.
3. Gaps are filled with the largest whole pieces of shorter tiers, then with a prefix of the shortest remaining piece.
4. Each tier's sequences are grouped into steps by attention cost and load-balanced across the ranks.

Every sequence except the last of a pool therefore fills its window exactly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.documents import get_document_texts
from kerbside.llm.tasks import Batches, map_batches, split_batches_by_size
from kerbside.llm.tokens import SLICE_BYTES, Encoder, BroadcastTokenizer

_SEQUENCE_SCHEMA = """sequence_id long, step_id long, rank int, window int, n_tokens int, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"""
_SEQUENCES_PER_BATCH = 256
_TASK_SHIFT = 33


@dataclass(frozen=True)
class PackingLayout:
    """Packing settings. Tier ``windows`` are ascending, and the longest is each rank's token budget per step."""

    windows: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    pool_tokens: int = 1 << 22

    def __post_init__(self):
        if (
            not self.windows
            or list(self.windows) != sorted(set(self.windows))
            or min(*self.windows, self.ranks) < 1
        ):
            raise ValueError(
                "windows must be positive and ascend, and there must be a rank"
            )


class Piece(NamedTuple):
    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    window: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The quadratic attention cost, given that attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    layout: PackingLayout = PackingLayout(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack the tokens into sequences.

    Returns one row per sequence: a unique ``sequence_id``, the ``step_id`` and ``rank`` that train on it, its
    ``window``, ``n_tokens``, the unpadded ``token_ids`` (little-endian uint32) and its ``pieces``. Each piece holds
    ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` in total, and begins at
    ``offset`` in the sequence.

    A null or empty text produces only the EOS token, and long texts are split into as many pieces as needed. Duplicate
    texts are each packed; among equal-length pieces, the later one is packed first. Rows with a null id are dropped and
    the rest are deduplicated by id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer = BroadcastTokenizer.read(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Batches) -> Batches:
        sequence_id = step_id = TaskContext.get().partitionId() << _TASK_SHIFT
        rows = []
        for doc_ids, encoded_docs in _iter_token_pools(
            batches, tokenizer.encoder(), eos_id, layout.pool_tokens
        ):
            for step in balance_steps(
                pack_tiers([len(tokens) for tokens in encoded_docs], layout.windows),
                layout,
            ):
                for rank, seq in step:
                    metadata = {
                        "sequence_id": sequence_id,
                        "step_id": step_id,
                        "rank": rank,
                    }
                    rows.append(
                        metadata | _build_sequence_row(seq, doc_ids, encoded_docs)
                    )
                    sequence_id += 1
                step_id += 1
                if len(rows) >= _SEQUENCES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(get_document_texts(docs), pack_partition, _SEQUENCE_SCHEMA)


def pack_tiers(lengths: Sequence[int], windows: Sequence[int]) -> list[PackedSequence]:
    """Bin-pack documents into sequences. Pieces refer to documents by their index in ``lengths``."""
    tiers: list[list[Piece]] = [[] for _ in windows]

    def add_to_tier(piece: Piece) -> None:
        insort(tiers[bisect_left(windows, piece.length)], piece)

    for doc_idx, length in enumerate(lengths):
        for start in range(0, length, windows[-1]):
            add_to_tier(Piece(min(windows[-1], length - start), doc_idx, start))

    sequences = []
    for tier_idx in reversed(range(len(windows))):
        while tiers[tier_idx]:
            pieces, remaining = [], windows[tier_idx]
            for candidates in tiers[tier_idx::-1]:
                while num_fitting := bisect_left(candidates, (remaining + 1,)):
                    pieces.append(candidates.pop(num_fitting - 1))
                    remaining -= pieces[-1].length
            if remaining and (shortest_tier := next(filter(None, tiers), None)):
                length, doc_idx, start = shortest_tier.pop(0)
                pieces.append(Piece(remaining, doc_idx, start))
                add_to_tier(Piece(length - remaining, doc_idx, start + remaining))
            sequences.append(PackedSequence(windows[tier_idx], pieces))
    return sequences


def balance_steps(
    sequences: Sequence[PackedSequence], layout: PackingLayout
) -> list[list[tuple[int, PackedSequence]]]:
    """Group sequences of the same window and similar cost into steps, and assign ranks so as to avoid stragglers.

    Steps are ordered by mean document index, which interleaves the tiers.
    """
    steps = []
    for window in layout.windows:
        per_rank = layout.windows[-1] // window
        tier = sorted(
            (seq for seq in sequences if seq.window == window),
            key=lambda seq: -seq.cost,
        )
        for start in range(0, len(tier), per_rank * layout.ranks):
            steps.append(
                _assign_to_ranks(
                    tier[start : start + per_rank * layout.ranks],
                    layout.ranks,
                    per_rank,
                )
            )
    return sorted(
        steps, key=lambda step: np.mean([seq.pieces[0].document for _, seq in step])
    )


def _assign_to_ranks(
    sequences: Sequence[PackedSequence], num_ranks: int, per_rank: int
) -> list[tuple[int, PackedSequence]]:
    """Assign each sequence to the least-loaded rank with spare capacity. Expects descending cost order."""
    loads = [0] * num_ranks
    free_slots = [per_rank] * num_ranks
    assignments = []
    for seq in sequences:
        rank = min(
            (rank for rank in range(num_ranks) if free_slots[rank]),
            key=loads.__getitem__,
        )
        loads[rank] += seq.cost
        free_slots[rank] -= 1
        assignments.append((rank, seq))
    return assignments


def _iter_token_pools(
    batches: Batches, encoder: Encoder, eos_id: int, pool_size: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield (document ids, token arrays) for pools of consecutive documents with about ``pool_size`` tokens."""
    doc_ids, encoded_docs, token_count = [], [], 0
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"], eos_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(doc_tokens)
            if (token_count := token_count + len(doc_tokens)) >= pool_size:
                yield doc_ids, encoded_docs
                doc_ids, encoded_docs, token_count = [], [], 0
    yield doc_ids, encoded_docs


def _build_sequence_row(
    seq: PackedSequence, doc_ids: list[int], encoded_docs: list[np.ndarray]
) -> dict:
    pieces, token_slices, offset = [], [], 0
    for length, doc_idx, start in seq.pieces:
        pieces.append(
            (doc_ids[doc_idx], start, length, offset, len(encoded_docs[doc_idx]))
        )
        token_slices.append(encoded_docs[doc_idx][start : start + length])
        offset += length
    token_ids = np.concatenate(token_slices).astype("<u4").tobytes()
    return {
        "window": seq.window,
        "n_tokens": offset,
        "token_ids": token_ids,
        "pieces": pieces,
    }
