"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. Languages that do not use that script are excluded,
and the rest are scored by a naive Bayes model over character n-grams. The Viterbi algorithm then
finds the highest-scoring sequence of word labels, with a penalty for each language switch.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.llm.arrays import offsets_to_parent_indices
from txnflow.llm.batches import Columns, map_texts
from txnflow.llm.scripts import (
    NO_LETTER,
    SCRIPTS,
    to_code_points,
    folding_table,
    script_table,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
# Caps the model size at 64 MB, at four bytes per feature.
MAX_LANGUAGES = 256
# A language uses a script if at least this fraction of its words are written in it.
MIN_SCRIPT_SHARE = 0.05
# Smoothing: the probability mass each language reserves for unseen n-grams.
UNSEEN_SHARE = 0.01
# Caps one word's n-gram evidence against a language, so that a proper name cannot start a new span.
MAX_WORD_EVIDENCE = 6.0
VITERBI_BLOCK_WORDS = 1024

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_SCHEMA = """doc_id long, lang_pred string, score double,
    spans array<struct<start: long, end: long, lang: string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and script usage for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams and scripts in each full `text`, grouped by `lang`.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time. If
    no usable rows remain, the model has no languages. Raises ValueError if there are more than
    MAX_LANGUAGES labels.
    """
    labelled_df = labelled_df.select("lang", "text").filter("lang IS NOT NULL")
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    sparse_counts = (
        map_texts(
            labelled_df,
            lambda batch: _count_features(batch, labels),
            "cell long, n long",
        )
        .groupBy("cell")
        .agg(*aliased_columns(n="sum(n)"))
        .toArrow()
    )
    counts = np.zeros((len(labels), NUM_FEATURES + len(SCRIPTS)))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    has_data = counts[:, NUM_FEATURES:].any(axis=1)
    ngram_counts, script_counts = np.hsplit(counts[has_data], [NUM_FEATURES])
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        [label for label, is_trained in zip(labels, has_data) if is_trained],
        np.log((1 - UNSEEN_SHARE) * frequencies + UNSEEN_SHARE / NUM_FEATURES).astype(
            np.float32
        ),
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each document, without a shuffle.

    Spans cover the whole text and use code point offsets, end exclusive. `lang_pred` is the
    language with the most letters, with ties broken by name. `score` is its fraction of the letters
    multiplied by its probability on those letters. `switch_penalty` is in log-likelihood units.

    Null text and text without letters is labelled `und`, with score 0 and no spans, as is all text
    if the model has no languages. Words in a script that no language uses join the surrounding
    span; a text with only such words gets the first language and score 0. Other columns are
    ignored.
    """
    if switch_penalty <= 0:
        raise ValueError("the switch penalty must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda batch: _predict_batch(batch, broadcast_model.value, switch_penalty),
        _RESULT_SCHEMA,
    )


def viterbi_path(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through `scores[language, word]` as (start, end, language) runs.

    The score of the best path ending in a language at a given word is that language's cumulative
    score plus a `bonus` gained from earlier words labelled with other languages. The bonus is a
    running maximum, so relaxation is vectorised over a block of words, and each pass over the block
    allows one more switch.
    """
    totals = np.cumsum(scores, axis=1, dtype=np.float64)
    bonus = np.zeros_like(totals)
    last = scores.shape[1] - 1
    for block_start in range(0, last, VITERBI_BLOCK_WORDS):
        prev = slice(block_start, min(block_start + VITERBI_BLOCK_WORDS, last))
        block = bonus[:, block_start + 1 : prev.stop + 1]
        block[:] = bonus[:, block_start, None]
        while True:
            switch_bonus = (
                (totals[:, prev] + bonus[:, prev]).max(axis=0)
                - penalty
                - totals[:, prev]
            )
            if not (switch_bonus > block).any():
                break
            np.maximum(block, np.maximum.accumulate(switch_bonus, axis=1), out=block)

    runs = []
    while last >= 0:
        language = int((totals[:, last] + bonus[:, last]).argmax())
        start = int(bonus[language].searchsorted(bonus[language, last]))
        runs.append((start, last + 1, language))
        last = start - 1
    return runs[::-1]


@dataclass(frozen=True)
class _EncodedWords:
    """Word features for a batch of texts, with one position per letter and one per word end."""

    features: list[np.ndarray]
    text_offsets: np.ndarray
    word_positions: np.ndarray
    word_scripts: np.ndarray
    word_lengths: np.ndarray
    word_starts: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        code_points, offsets = to_code_points(texts)
        folded = folding_table().take(code_points)
        in_word = folded > 0
        indices = np.flatnonzero(in_word | np.roll(in_word, 1))
        folded = folded[indices]
        in_word = in_word[indices]
        scripts = script_table().take(code_points[indices])

        is_mark = in_word & (scripts == NO_LETTER)
        if is_mark.any():
            # A combining mark inherits the script of its base character.
            scripts = scripts[np.maximum.accumulate(np.arange(len(scripts)) * ~is_mark)]
        word_positions = np.flatnonzero(
            (scripts != NO_LETTER) & (scripts != np.roll(scripts, 1))
        )
        text_offsets = indices.searchsorted(offsets)
        word_offsets = word_positions.searchsorted(text_offsets)

        features, context = [], np.zeros_like(folded)
        for length in range(MAX_NGRAM_LENGTH):
            ngram_hash = (
                context + folded * MAX_NGRAM_LENGTH + length
            ) * _HASH_MULTIPLIER
            features.append((ngram_hash >> (32 - FEATURE_BITS)).astype(np.intp))
            context = np.roll(ngram_hash * in_word, 1)
        return cls(
            features,
            text_offsets,
            word_positions=word_positions,
            word_scripts=scripts[word_positions],
            word_lengths=np.add.reduceat(in_word, word_positions, dtype=np.int32),
            word_starts=indices[word_positions]
            - offsets[offsets_to_parent_indices(word_offsets)],
            word_offsets=word_offsets,
        )


def _count_features(batch: pa.RecordBatch, labels: list[str]) -> Columns:
    """Return sparse counts for a matrix with language rows and feature, then script, columns."""
    encoded = _EncodedWords.of(batch["text"])
    label_ids, text_rows = np.unique(
        pc.index_in(batch["lang"], pa.array(labels, pa.string())).to_numpy(),
        return_inverse=True,
    )
    width = NUM_FEATURES + len(SCRIPTS)
    ngram_base = np.repeat(text_rows * width, np.diff(encoded.text_offsets))
    script_base = np.repeat(
        text_rows * width + NUM_FEATURES, np.diff(encoded.word_offsets)
    )
    counts = np.bincount(
        script_base + encoded.word_scripts, minlength=len(label_ids) * width
    )
    for feature in encoded.features:
        counts += np.bincount(ngram_base + feature, minlength=len(counts))
    rows, columns = np.divmod(np.flatnonzero(counts), width)
    return {
        "cell": label_ids[rows].astype(np.int64) * width + columns,
        "n": counts[counts > 0],
    }


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: float
) -> Columns:
    encoded = _EncodedWords.of(batch["text"])
    allowed = model.uses_script[:, encoded.word_scripts]
    candidates = np.flatnonzero(allowed.any(axis=1))
    allowed, names = allowed[candidates], [model.languages[i] for i in candidates]
    scores = _score_words(
        encoded, model.log_probabilities[candidates], allowed, penalty
    )
    known_lengths = encoded.word_lengths * allowed.any(axis=0)

    def predict_text(word_slice: slice, text_length: int) -> tuple[str, float, list]:
        if word_slice.start == word_slice.stop or not model.languages:
            return UNDETERMINED, 0.0, []
        text_candidates = np.flatnonzero(allowed[:, word_slice].any(axis=1))
        if not text_candidates.size:
            return model.languages[0], 0.0, [(0, text_length, model.languages[0])]
        text_scores = scores[text_candidates, word_slice]
        word_starts = encoded.word_starts[word_slice]
        run_starts, run_ends, languages = np.array(viterbi_path(text_scores, penalty)).T
        labels = np.repeat(languages, run_ends - run_starts)
        letter_counts = np.bincount(labels, known_lengths[word_slice])
        dominant = letter_counts.argmax()
        log_likelihoods = text_scores.sum(
            axis=1, where=labels == dominant, dtype=np.float64
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max())
        score = (
            letter_counts[dominant]
            / encoded.word_lengths[word_slice].sum()
            * odds[dominant]
            / odds.sum()
        )
        boundaries = [0, *word_starts[run_starts[1:]].tolist(), text_length]
        spans = zip(
            boundaries, boundaries[1:], (names[i] for i in text_candidates[languages])
        )
        return names[text_candidates[dominant]], score, list(spans)

    offsets = encoded.word_offsets.tolist()
    text_lengths = pc.utf8_length(batch["text"]).to_pylist()
    predictions = map(predict_text, map(slice, offsets, offsets[1:]), text_lengths)
    return {
        "doc_id": batch["doc_id"],
        **dict(zip(("lang_pred", "score", "spans"), zip(*predictions))),
    }


def _score_words(
    encoded: _EncodedWords,
    log_probabilities: np.ndarray,
    allowed: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return each language's log-likelihood per word, relative to the best language for it."""
    scores = np.empty(allowed.shape, np.float32)
    for row, language_log_probs in zip(scores, log_probabilities):
        letter_scores = sum(
            language_log_probs.take(feature) for feature in encoded.features
        )
        row[:] = (
            np.add.reduceat(letter_scores, encoded.word_positions) / MAX_NGRAM_LENGTH
        )
    best = scores.max(axis=0, where=allowed, initial=np.finfo(np.float32).min)
    # Switching away and back must cost less than keeping a language for a script it does not use.
    disallowed_score = np.float32(-2 * penalty - 1) * allowed.any(axis=0)
    return np.where(
        allowed, np.maximum(scores - best, -MAX_WORD_EVIDENCE), disallowed_score
    )
