"""Format chat logs as training text, using only Spark SQL.

Services often log the full conversation history with every request. Training on such a log would repeat the early
turns many times, so conversations that are a prefix of a longer one are dropped before the rest are rendered.

Turns are ordered by turn number, nulls last. Exact duplicate turns are removed, while distinct rows with the same
turn number are all kept, in a deterministic order. A null role becomes ``unknown`` and a null text becomes empty. Rows
with a null ``conv_id`` are dropped, extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.joins import fits_broadcast, lookup_join
from kerbside.workspace import materialize

UNKNOWN_ROLE = "unknown"

_NULL_TURN_SENTINEL = (1 << 63) - 1
_HASH_COLUMNS = ("a", "b")
_CHUNK_KEYS = ("conv_id", "first_turn", "slice")
_PREFIX_KEYS = ("length", *_HASH_COLUMNS)


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` with a zero-width space so they cannot be parsed as turn boundaries."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = F.replace(
                    text,
                    F.lit(marker),
                    F.lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
                )
        return text


def format_chats(
    chat_log: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the maximal conversations of a log with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Identical conversations are deduplicated, keeping the smallest id. Returns ``conv_id``, ``part``, ``n_turns``, the
    rendered ``text`` and the ``loss_spans`` (``start``, ``end`` in code points) covering the trained role's texts and
    their closing markers. A conversation with more than ``part_turns`` turns is split into parts of about that size,
    so no task collects an unbounded number of turns. Concatenating the parts in ascending order gives the full
    conversation. Texts are never truncated.
    """
    if part_turns < 1:
        raise ValueError("a part needs a turn")
    turns = _split_into_chunks(_normalize_turns(chat_log), part_turns)
    hashes = F.sort_array(
        F.collect_set(F.struct("turn", *_hash_turn(F.col("role"), F.col("text"))))
    )
    chunks = materialize(
        turns.groupBy(*_CHUNK_KEYS).agg(
            *(hashes[name].alias(name) for name in _HASH_COLUMNS)
        ),
        "turns",
    )
    offsets = materialize(_compute_chunk_offsets(chunks), "openings")
    can_broadcast = fits_broadcast(offsets)
    maximal = _find_maximal_conversations(
        _compute_prefix_hashes(
            lookup_join(chunks, offsets, _CHUNK_KEYS, "left", can_broadcast)
        )
    )

    parts = offsets.select(*_CHUNK_KEYS, F.expr(f"before div {part_turns} AS part"))
    maximal_parts = (
        maximal.join(parts, "conv_id", "left")
        .select("conv_id", "part")
        .fillna({"part": 0})
    )
    # This is the only shuffle of the texts, and it follows map-side deduplication.
    return (
        lookup_join(turns, parts, _CHUNK_KEYS, "left", can_broadcast)
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(F.collect_set(F.struct("turn", "role", "text")).alias("turns"))
        .join(maximal_parts, ["conv_id", "part"], "left_semi")
        .withColumn("turns", _sort_and_escape_turns(F.col("turns"), template))
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            _render_turns(F.col("turns"), template).alias("text"),
            _compute_loss_spans(F.col("turns"), template).alias("loss_spans"),
        )
    )


def _normalize_turns(chat_log: DataFrame) -> DataFrame:
    return chat_log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def _hash_turn(role: Column, text: Column) -> list[Column]:
    """Return the two halves of a 128-bit hash of role and text. They also break ties between equal turn numbers."""
    return [F.xxhash64(F.lit(name), role, text).alias(name) for name in _HASH_COLUMNS]


def _split_into_chunks(turns: DataFrame, size: int) -> DataFrame:
    """Split conversations into chunks of at most about ``size`` turns, ordered by ``first_turn`` and ``slice``.

    A chunk is a range of turn numbers. A range with more than ``size`` rows, caused by null or duplicate turn numbers,
    is split further by turn number and then by hash range.
    """
    bucketed = turns.withColumn(
        "first_turn",
        F.expr(
            f"coalesce(try_subtract(turn, pmod(turn, {size})), {-_NULL_TURN_SENTINEL - 1}L)"
        ),
    )
    oversized = (
        bucketed.groupBy("conv_id", "first_turn").count().filter(F.col("count") > size)
    )
    shifts = oversized.selectExpr(
        "conv_id", "first_turn", f"63 - int(ceil(log2(count / {size}))) AS shift"
    )
    with_shifts = lookup_join(
        bucketed,
        materialize(shifts, "crowded-turns"),
        ["conv_id", "first_turn"],
        "left",
    )
    leading_bits = F.call_function(
        "shiftright", _hash_turn(F.col("role"), F.col("text"))[0], F.col("shift")
    )
    return with_shifts.withColumns(
        {
            "first_turn": F.expr("if(shift IS NULL, first_turn, turn)"),
            "slice": F.coalesce(leading_bits, F.lit(0)),
        }
    ).drop("shift")


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's turn offset (``before``), prefix hash and whether another chunk follows (``goes_on``).

    Single-chunk conversations are omitted. The per-conversation window processes only one summary row per chunk.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("first_turn", "slice")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        *_CHUNK_KEYS,
        F.coalesce(F.sum(F.size("a")).over(preceding_window), F.lit(0)).alias("before"),
        F.lead("slice").over(conv_window).isNotNull().alias("goes_on"),
    )
    with_offsets = lookup_join(
        chunks,
        materialize(offsets.filter("before > 0 OR goes_on"), "places"),
        _CHUNK_KEYS,
        "inner",
    )
    chunk_hashes = {
        name: F.element_at(_rolling_hash(name, F.lit(0).cast("long")), -1)
        for name in _HASH_COLUMNS
    }
    prefix_hashes = [
        F.bit_xor(name).over(preceding_window).alias(f"{name}_before")
        for name in _HASH_COLUMNS
    ]
    return with_offsets.withColumns(chunk_hashes).select(
        *offsets.columns, *prefix_hashes
    )


def _rolling_hash(hash_col: str, initial_hash: Column) -> Column:
    """Compute one half of the rolling hash after each turn of a chunk.

    Each turn XORs in a term derived from its position and content. Unlike a chained hash, this can be computed for
    all chunks in parallel, propagating only each chunk's final value.
    """

    def append_hash(acc: Column, turn_hash: Column) -> Column:
        term = F.xxhash64(F.col("before") + F.size(acc), turn_hash)
        return F.array_append(acc, F.element_at(acc, -1).bitwiseXOR(term))

    return F.aggregate(
        hash_col,
        F.array(initial_hash),
        append_hash,
        lambda acc: F.slice(acc, 2, F.size(acc)),
    )


def _compute_prefix_hashes(chunks: DataFrame) -> DataFrame:
    """Return the ``length`` and rolling hash of every conversation prefix; ``is_whole`` flags full conversations."""
    filled = chunks.fillna(
        {"before": 0, "goes_on": False, "a_before": 0, "b_before": 0}
    )
    hashes = F.arrays_zip(
        *(
            _rolling_hash(name, F.col(f"{name}_before")).alias(name)
            for name in _HASH_COLUMNS
        )
    )
    exploded = filled.select(
        "conv_id",
        "before",
        "goes_on",
        F.size("a").alias("size"),
        F.posexplode_outer(hashes),
    )
    is_whole = "pos + 1 = size AND NOT goes_on AS is_whole"
    return exploded.selectExpr(
        "conv_id", "before + pos + 1 AS length", "col.*", is_whole
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the ids of the distinct conversations that are not a prefix of a longer one."""
    # Deduplicate both sides by hash first to avoid skew: one greeting may start a third of all conversations.
    conversations = (
        prefixes.filter("is_whole")
        .groupBy(*_PREFIX_KEYS)
        .agg(F.min("conv_id").alias("conv_id"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select(*_PREFIX_KEYS).distinct()
    return conversations.join(proper_prefixes, list(_PREFIX_KEYS), "left_anti").select(
        "conv_id"
    )


def _sort_and_escape_turns(turns: Column, template: ChatTemplate) -> Column:
    """Sort turns in the order used for prefix hashing and escape any template markers in them."""

    def to_sortable_struct(turn: Column) -> Column:
        escaped = (
            template.defused(turn[name]).alias(name) for name in ("role", "text")
        )
        return F.struct(
            turn["turn"].alias("turn"),
            *_hash_turn(turn["role"], turn["text"]),
            *escaped,
        )

    return F.sort_array(F.transform(turns, to_sortable_struct))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        suffix = template.closing + template.after_turn
        return F.concat(
            F.lit(template.opening),
            turn["role"],
            F.lit(template.after_role),
            turn["text"],
            F.lit(suffix),
        )

    return F.array_join(F.transform(turns, render), "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["size"]
            + len(template.opening)
            + F.length(turn["role"])
            + len(template.after_role)
        )
        end = start + F.length(turn["text"]) + len(template.closing)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.after_turn)).alias("size"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).cast("long").alias("size"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
