"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbside.llm.arrays import to_byte_buffer

# Bytes of text to encode at a time. Splitting the text into words takes about 20x as much memory.
SLICE_BYTES = 2 << 20

# Size limit of each worker's cache of words and their token IDs. An entry takes about 50 bytes.
_REMEMBERED_BYTES = 32 << 20
_TYPICAL_WORD_BYTES = 64
_WORDS_PER_CALL = 200
_SPLIT_DELIMITERS = b" \n,."
# Separator word: a single token in typical vocabularies, and rarely a prefix of another token.
_MARKER = b" Utah"
_PROBE_TEXT = "Don't  stop,go;\n\n  at 1234 or\t x.\nNew York\xa0 a été, \n 漢字 ΟΔΟΣ é \r\nof    example.com. \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens and appends an end-of-text ID to each.

    Most tokenizers never merge across the space between two words. For those, each distinct word is encoded once and
    the per-word IDs are concatenated, which is several times faster. Other tokenizers fall back to whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.by_words = self._keeps_words_apart()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        words, word_offsets = _split_texts(texts, self.by_words)
        dict_encoded = words.dictionary_encode()
        ids, byte_offsets = to_byte_buffer(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = byte_offsets[word_offsets] // 4
        return np.insert(ids.view(np.uint32), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _keeps_words_apart(self) -> bool:
        """Return whether the tokenizer splits at every kind of word boundary that this module uses."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.lstrip or token.rstrip or _may_split_token(token.content)
            for token in added_tokens
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        words = _split_texts(pa.array([_PROBE_TEXT]), by_words=True)[0].to_pylist()
        return pre_tokenize(_PROBE_TEXT) == [
            piece for word in words for piece in pre_tokenize(word.decode())
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each distinct word as packed bytes, encoding and caching any cache misses."""
        while self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            keep_count = 3 * len(self._known_words) // 4
            self._known_words, self._known_ids = (
                self._known_words[:keep_count],
                self._known_ids[:keep_count],
            )
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = self._encoded(new_words.to_numpy(zero_copy_only=False))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        # Arrow's memory pool would otherwise retain the old arrays' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices)

    def _encoded(self, words: np.ndarray) -> pa.Array:
        ids = np.empty_like(words)
        is_joinable = np.array(
            [
                word[0] in _SPLIT_DELIMITERS and len(word) <= _TYPICAL_WORD_BYTES
                for word in words
            ],
            bool,
        )
        is_joinable &= self.by_words
        for mask, encode in (
            (is_joinable, self._encoded_together),
            (~is_joinable, self._encoded_apart),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                ids[batch_indices] = np.array(
                    encode(words[batch_indices].tolist()), object
                )
        return pa.array(ids, pa.large_binary())

    def _encoded_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one separator-joined text, which is much cheaper than encoding many short texts.

        Falls back to encoding them individually if the result does not split cleanly on the separator.
        """
        separator_ids, joined_ids = self._encoded_apart([_MARKER, _MARKER.join(words)])
        parts = joined_ids.split(separator_ids) if len(separator_ids) == 4 else []
        if len(parts) == len(words) and not any(len(part) % 4 for part in parts):
            return parts
        return self._encoded_apart(words)

    def _encoded_apart(self, texts: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _may_split_token(added_token: str) -> bool:
    """Return whether a word boundary could fall inside this token or inside the whitespace before it."""
    return added_token[0] not in string.punctuation or not set(
        added_token.encode()
    ).isdisjoint(_SPLIT_DELIMITERS)


def _split_texts(texts: pa.Array, by_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts (whole texts if ``by_words`` is false) and the offsets that delimit each text."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = (
        _find_word_boundaries(data) if by_words else np.zeros(len(data) + 1, bool)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words, np.searchsorted(boundaries, offsets)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines after visible ASCII, spaces before a letter, and commas and periods after a letter."""
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    is_letter = (data | 0x20) - ord("a") < 26
    ends_word = (
        ((curr_byte == 0x20) | (curr_byte == 0x0A))
        & (prev_byte > 0x20)
        & (prev_byte < 0x7F)
    )
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    starts_word = (curr_byte == 0x20) & (
        is_letter[2:] | (next_byte > 0xC2) & (next_byte < 0xE1) | (next_byte > 0xE3)
    )
    is_punctuation = ((curr_byte == ord(",")) | (curr_byte == ord("."))) & is_letter[
        :-2
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(curr_byte) + 1] = ends_word | starts_word | is_punctuation
    return is_boundary


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A broadcast tokenizer definition, so executors do not need a local copy of the file."""

    definition: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        return cls(spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")))

    def encoder(self) -> Encoder:
        """Return this worker process's encoder, whose word cache is reused across tasks."""
        return _load_encoder(self.definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)
