"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams in its labelled texts, and Spark aggregates the counts. The model is a single broadcast
matrix of log probabilities. Each batch of texts is scored by multiplying its sparse count matrix by that matrix.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import value_counts, lengths_to_offsets, find_run_starts
from kerbside.llm.documents import deduplicate_by_key, get_document_texts
from kerbside.llm.tasks import Batches, map_batches, split_batches_by_size

UNDETERMINED = "und"

# Maximum number of cells in the model matrix (four bytes each). With many languages, fewer hash buckets are used.
_MAX_CELLS = 1 << 23
_SLICE_CHARS = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B1
# Short texts, such as names, carry little signal, so the fit is smoothed with this many typical pseudo-characters.
_TYPICAL_CHARS = 50


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes lowercased character n-grams of length 1 to ``order`` into ``2 ** bits`` buckets."""

    order: int
    bits: int

    def counts(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse partial counts as (text index, bucket, count), sorted by text. They sum to the full counts."""
        padded = [f" {text.lower()} " for text in texts]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join([*padded, " " * self.order]).encode("utf-32-le"), "<u4"
        )
        cell_dtype = np.uint32 if len(texts) << self.bits <= 1 << 32 else np.int64
        for start in range(0, offsets[-1], _SLICE_CHARS):
            stop = min(start + _SLICE_CHARS, offsets[-1])
            lengths = np.diff(offsets.clip(start, stop))
            row_offsets = np.repeat(
                np.arange(len(texts), dtype=cell_dtype) << self.bits, lengths
            )
            remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(start, stop)
            hashes = np.ones(stop - start, np.uint32)
            cells = []
            for shift in range(self.order):
                hashes = (
                    (hashes ^ (hashes >> 15))
                    + code_points[start + shift : stop + shift]
                ) * _HASH_MULTIPLIER
                cells.append(
                    (row_offsets | hashes >> (32 - self.bits))[remaining_chars > shift]
                )
            unique_cells, counts = value_counts(np.concatenate(cells))
            yield unique_cells >> self.bits, unique_cells & (
                (1 << self.bits) - 1
            ), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier. ``log_likelihoods`` has a row per hash bucket and a column per language.

    ``typical`` is each language's mean log-likelihood per n-gram on its training texts.
    """

    languages: list[str]
    features: NgramFeatures
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    typical: np.ndarray

    def predict(
        self, texts: list[str], min_fit: float | None = None
    ) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        log_probs = self._evidence(texts)
        # Each character is counted once per n-gram length, so divide by the order to avoid overconfidence.
        scores = self.log_priors + log_probs / self.features.order
        posterior = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        best_indices = scores.argmax(1)
        is_determined = [
            any(map(str.isalpha, text))
            and (
                min_fit is None
                or self._fits(text, row, idx, min_fit)
                or self._words_fit(text, idx, min_fit)
            )
            for text, row, idx in zip(texts, log_probs, best_indices)
        ]
        labels = [
            self.languages[idx] if known else UNDETERMINED
            for idx, known in zip(best_indices, is_determined)
        ]
        return labels, posterior * is_determined

    def _evidence(self, texts: list[str]) -> np.ndarray:
        """Return the total n-gram log-likelihood of each text under each language."""
        log_probs = np.zeros((len(texts), len(self.languages)))
        for rows, buckets, counts in self.features.counts(texts):
            starts = find_run_starts(rows)
            log_probs[rows[starts]] += np.add.reduceat(
                self.log_likelihoods.take(buckets, 0) * counts[:, None], starts
            )
        return log_probs

    def _fits(
        self, text: str, log_probs: np.ndarray, lang_idx: int, min_fit: float
    ) -> bool:
        """Check whether the mean n-gram log-likelihood reaches ``min_fit``, where chance is 0 and typical is 1."""
        chance = -self.features.bits * math.log(2)
        typical = self.typical[lang_idx]
        mean = (
            log_probs[lang_idx] / self.features.order + _TYPICAL_CHARS * typical
        ) / (len(text) + 1 + _TYPICAL_CHARS)
        return bool(mean >= chance + min_fit * (typical - chance))

    def _words_fit(self, text: str, lang_idx: int, min_fit: float) -> bool:
        """Check the fit after removing language-neutral numbers, codes and symbols."""
        words = " ".join(
            word
            for word in re.findall(r"\w+", text)
            if word.isalpha() or not word.isascii()
        )
        return bool(words) and self._fits(
            words, self._evidence([words])[0], lang_idx, min_fit
        )


def fit_language_model(
    docs: DataFrame, order: int = 3, bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full text of every document with a non-null ``text`` and ``lang``.

    Rows with a null id are dropped and the rest are deduplicated by id. If no rows remain, the model has no languages.
    """
    train_df = deduplicate_by_key(
        docs.select(
            "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
        )
    ).dropna()
    docs_per_language = dict(train_df.groupBy("lang").count().collect())
    languages = sorted(docs_per_language)
    features = NgramFeatures(
        order, min(bits, (_MAX_CELLS // max(len(languages), 1)).bit_length() - 1)
    )
    shape = (1 << features.bits, len(languages))

    def count_ngrams(batches: Batches) -> Batches:
        totals = np.zeros(shape[0] * shape[1], np.int64)
        for batch in split_batches_by_size(batches, "text", _SLICE_CHARS):
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for rows, buckets, counts in features.counts(batch["text"].to_pylist()):
                np.add.at(totals, buckets * shape[1] + labels[rows], counts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    cell_counts = (
        map_batches(train_df.drop("doc_id"), count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.full(shape, smoothing)
    counts.flat[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    doc_counts = np.array(
        [docs_per_language[language] for language in languages], float
    )
    log_likelihoods = np.log(counts / counts.sum(0)).astype(np.float32)
    counts -= smoothing
    typical = np.einsum("sl,sl->l", counts, log_likelihoods) / counts.sum(0)
    return LanguageModel(
        languages,
        features,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        typical,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each document, based only on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. Long texts are scored in slices. Rows with a null id are dropped and the rest
    are deduplicated by id. Other columns are ignored, and empty input returns an empty DataFrame.

    The score only compares the known languages, so it can be high for a text in an unknown one. If ``min_fit`` is set,
    texts whose fit to the most likely language is below it also get ``und``. The fit is the mean log-likelihood per
    n-gram, scaled so that chance is 0 and the language's training texts are 1. Short texts are smoothed towards 1.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", 8 * _SLICE_CHARS):
            labels, scores = broadcast_model.value.predict(
                batch["text"].to_pylist(), min_fit
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": labels, "score": scores}
            )

    return map_batches(
        get_document_texts(docs),
        predict_batches,
        "doc_id long, lang_pred string, score double",
    )
