"""Tests for deduplicating and rendering chat logs. All turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from kerbside.llm import jobs
from kerbside.llm.chats import format_chats
from kerbside.operators import joins
from kerbside.sources.tables import read_table, create_small_dataframe

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def render_maximal_conversations(conversations):
    def is_superseded(conv_id, turns):
        prefix_matches = [
            (len(other), -other_id)
            for other_id, other in conversations.items()
            if other[: len(turns)] == turns
        ]
        return max(prefix_matches) > (len(turns), -conv_id)

    return {
        conv_id: render_chatml(turns)
        for conv_id, turns in conversations.items()
        if not is_superseded(conv_id, turns)
    }


def reassemble_texts(chats):
    parts = defaultdict(list)
    for row in sorted(chats.collect()):
        assert row.part == len(parts[row.conv_id])
        parts[row.conv_id].append(row.text)
    return {conv_id: "".join(texts) for conv_id, texts in parts.items()}


def test_drops_conversations_that_are_prefixes_of_others(spark, many_tasks):
    rng = Random(2)
    choices = [("user", "hi"), ("assistant", "hi"), ("use", "rhi")]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(1, 6)) for conv_id in range(300)
    }
    rows = [
        (conv_id, number, *turn)
        for conv_id, turns in conversations.items()
        for number, turn in zip(sorted(rng.sample(range(-5, 15), len(turns))), turns)
    ]
    turns_df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)) + rows[:99], TURN_SCHEMA
    )
    expected = render_maximal_conversations(conversations)
    assert (
        50 < len(expected) < 200
        and reassemble_texts(format_chats(turns_df, part_turns=4)) == expected
    )


def test_loss_spans_cover_assistant_turns_and_special_tokens_are_sanitized(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "🙂<|im_end|>"),
        ("assistant", "Oui é"),
        ("user", "?"),
        ("assistant", ""),
    ]
    [row] = format_chats(
        create_small_dataframe(
            spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
        )
    ).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Oui é<|im_end|>",
        "<|im_end|>",
    ]
    assert row.n_turns == row.text.count("<|im_end|>") == 5


def test_handles_nulls_ties_long_texts_and_column_name_collisions(spark):
    long_text = "word " * 400_000
    rows = [(None, 0, "user", "lost"), (1, None, "user", long_text), (1, 7, None, None)]
    rows += [(2, 0, "user", "a"), (2, 0, "user", "b")]
    turns_df = create_small_dataframe(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS stretch", "3 AS hash_a", "4 AS turns"
    )
    actual = dict(format_chats(turns_df).select("conv_id", "text").collect())
    assert actual.keys() == {1, 2} and actual[1] == render_chatml(
        [("unknown", ""), ("user", long_text)]
    )
    assert actual[2] in (
        render_chatml([("user", "a"), ("user", "b")]),
        render_chatml([("user", "b"), ("user", "a")]),
    )


@pytest.mark.parametrize(
    "number, broadcast_bytes", [(None, joins.BROADCAST_BYTES), (3, 0)]
)
def test_splits_conversations_with_duplicate_or_null_turn_numbers(
    spark, monkeypatch, number, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    turns = [
        (-(1 << 63), "system", "first"),
        (2, "user", "second"),
        *((number, "user", f"t{i}") for i in range(600)),
    ]
    # Duplicate rows give conversation 2 different chunk boundaries from conversation 1. The prefix (3) is not split.
    conversations = {1: turns, 2: turns * 5, 3: turns[:2]}
    turns_df = create_small_dataframe(
        spark,
        [
            (conv_id, *turn)
            for conv_id, conv_turns in conversations.items()
            for turn in conv_turns
        ],
        TURN_SCHEMA,
    )
    parts = sorted(format_chats(turns_df, part_turns=32).collect())
    assert {row.conv_id for row in parts} == {1} and max(
        row.n_turns for row in parts
    ) < 64
    text = "".join(row.text for row in parts)
    assert text.startswith(render_chatml([("system", "first"), ("user", "second")]))
    assert sorted(text.split("<|im_start|>")) == sorted(
        render_chatml([turn[1:] for turn in turns]).split("<|im_start|>")
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_small_dataframe(spark, [], TURN_SCHEMA)).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        read_table(spark, sample_dir, "conversations").collect()
    ):
        conversations[conv_id].append((role, text))
    assert reassemble_texts(
        jobs.formatted_chats(spark, sample_dir)
    ) == render_maximal_conversations(conversations)
