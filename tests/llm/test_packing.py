"""Tests for sequence packing: each token is placed once, windows are full, and steps are load-balanced."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from kerbside.llm import jobs
from kerbside.llm.packing import (
    PackingLayout,
    PackedSequence,
    Piece,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from kerbside.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    token_ids,
    assign_random_ids,
)


def generate_random_lengths(seed, count):
    rng = Random(seed)
    return [1 + int(rng.lognormvariate(6, 1.2)) for _ in range(count)]


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    assert pack_tiers([27, 5, 7, 2, 3], windows=(4, 8, 16)) == [
        PackedSequence(16, [Piece(16, 0, 0)]),
        PackedSequence(16, [Piece(11, 0, 16), Piece(5, 1, 0)]),
        PackedSequence(8, [Piece(7, 2, 0), Piece(1, 3, 0)]),
        PackedSequence(4, [Piece(3, 4, 0), Piece(1, 3, 1)]),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 30, 3000])
def test_every_token_is_packed_once_and_only_last_window_needs_padding(count):
    lengths = generate_random_lengths(count, count)
    sequences = pack_tiers(lengths, PackingLayout().windows)
    packed_lengths = [0] * count
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    for length, doc_index, start in sorted(pieces, key=lambda piece: piece.start):
        assert start == packed_lengths[doc_index] and length > 0
        packed_lengths[doc_index] += length
    assert packed_lengths == lengths
    padding = [
        sequence.window - sum(piece.length for piece in sequence.pieces)
        for sequence in sequences
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_few_documents_are_split_unnecessarily():
    lengths = generate_random_lengths(1, 3000)
    piece_count = sum(
        len(sequence.pieces)
        for sequence in pack_tiers(lengths, PackingLayout().windows)
    )
    assert piece_count < 1.3 * sum(-(-length // 2048) for length in lengths)


def test_steps_are_load_balanced_across_ranks():
    layout = PackingLayout()
    sequences = pack_tiers(generate_random_lengths(2, 3000), layout.windows)
    steps = balance_steps(sequences, layout)
    assert sorted(sequence for step in steps for _, sequence in step) == sorted(
        sequences
    )
    cost_including_idle = 0
    for step in steps:
        cost_by_rank = Counter()
        tokens_by_rank = Counter()
        for rank, sequence in step:
            cost_by_rank[rank] += sequence.cost
            tokens_by_rank[rank] += sequence.window
        assert (
            len({sequence.window for _, sequence in step}) == 1
            and max(tokens_by_rank.values()) <= 2048
        )
        cost_including_idle += layout.ranks * max(cost_by_rank.values())
    assert sum(sequence.cost for sequence in sequences) > 0.97 * cost_including_idle


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(Random(size % 9), size % 30) for size in range(200)),
        ]
    )
    layout = PackingLayout(windows=(8, 32), ranks=2, pool_tokens=300)
    rows = pack_documents(
        documents(spark, texts),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        1,
        layout,
    ).collect()
    pieces_by_doc = defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert (
            len(ids)
            == row.n_tokens
            == sum(piece.length for piece in row.pieces)
            <= row.window
        )
        for piece in row.pieces:
            pieces_by_doc[piece.doc_id].append(
                (piece.start, ids[piece.offset : piece.offset + piece.length])
            )
    reconstructed = {
        doc_id: [token for _, ids in sorted(pieces) for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == token_ids(jobs.PACKING_TOKENIZER, texts, 1)
    assert len({row.sequence_id for row in rows}) == len(rows)


def test_job_returns_contiguous_pieces_with_little_padding(
    spark, sample_dir, sample_texts
):
    ids_by_doc = token_ids(jobs.PACKING_TOKENIZER, sample_texts, 1)
    sequence_lengths = Counter()
    for piece in jobs.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        doc_token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.offset) == (
            len(doc_token_ids),
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            doc_token_ids[piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, ids_by_doc.values()))
    assert (
        sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )
