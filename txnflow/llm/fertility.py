"""Text metrics: basic counts and tokenisation statistics from public vocabularies."""

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame

from txnflow.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from txnflow.llm.batches import Columns, map_texts
from txnflow.llm.corpus import resolve_tokenizer_path
from txnflow.llm.pieces import BYTE_LEVEL_PATTERN
from txnflow.llm.scripts import detect_dominant_scripts
from txnflow.llm.words import (
    TokenCache,
    DictionaryEncodedWords,
    create_word_token_cache,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "byte_share", "entropy")

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5
# Compute entropy over windows of this many tokens so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 128
# Longer words are tokenised in chunks because some tokenisers are quadratic in word length.
WORD_PART_CHARS = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A tokeniser with its expected word prefix and a mask of its raw-byte token ids."""

    encode: Callable[[str], list[int]]
    word_prefix: str
    is_byte: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Self:
        """Load a SentencePiece model. Byte-fallback pieces count as raw bytes."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return cls(
            model.Encode, "", np.array([model.is_byte(i) for i in range(len(model))])
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Load a tiktoken rank file. Tokens that are not valid UTF-8 count as raw bytes."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        is_byte = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            is_byte[rank] = token.decode(errors="ignore").encode() != token
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return cls(encoding.encode_ordinary, " ", is_byte)

    def encode_word(self, word: str) -> list[int]:
        ids = self.encode(self.word_prefix + word[:WORD_PART_CHARS])
        for start in range(WORD_PART_CHARS, len(word), WORD_PART_CHARS):
            ids += self.encode(word[start : start + WORD_PART_CHARS])
        return ids

    @cached_property
    def cache(self) -> TokenCache:
        """Token cache for words. Like the vocabulary, it is reused across a worker's tasks."""
        # Use a copy without the cache to avoid a reference cycle.
        return create_word_token_cache(replace(self).encode_word)


def load_public_vocabularies(tokenizer_dir: str | None = None) -> dict[str, Vocabulary]:
    """Load a byte-fallback and a byte-level vocabulary, which have different failure modes."""
    return {
        "piece": Vocabulary.from_sentencepiece(
            resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
        ),
        "multi": Vocabulary.from_ranks(
            resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
        ),
    }


def compute_text_metrics(
    docs: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, dominant `script` and metrics, without a shuffle.

    Words are delimited by ASCII whitespace. The counts for each row are `n_words`, `word_chars`
    (code points in words), `n_symbols` (matches of SYMBOL_PATTERN), `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words` (words in a five-word window that occurs
    more than once). Each vocabulary tokenises every word and adds these metrics:

    - `<name>_chars_per_token`: low for gibberish, all-caps text and runs of symbols;
    - `<name>_byte_share`: fraction of raw-byte tokens, high for binary data and encoding errors;
    - `<name>_entropy`: token entropy normalised by its maximum, low for repetitive text.

    All metrics are 0 for null text or text without words. `lang` is null if the input has no such
    column.
    """
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast(dict(vocabularies))

    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        words = DictionaryEncodedWords.split(batch["text"])
        columns = {name: batch[name] for name in ("doc_id", "text_hash", "lang")}
        columns |= {
            "script": detect_dominant_scripts(batch["text"]),
            **_compute_counts(batch["text"], words),
        }
        for name, vocabulary in broadcast_vocabs.value.items():
            ids, offsets = words.tokens(vocabulary.cache)
            n_tokens = np.maximum(np.diff(offsets), 1)
            columns[f"{name}_chars_per_token"] = columns["word_chars"] / n_tokens
            columns[f"{name}_byte_share"] = (
                segment_sums(vocabulary.is_byte[ids], offsets) / n_tokens
            )
            columns[f"{name}_entropy"] = _relative_entropy(ids, offsets)
        return columns

    lang_expr = "string(lang)" if "lang" in docs.columns else "string(NULL)"
    fields = [
        "doc_id long, text_hash long, lang string, script string",
        *(f"{count} long" for count in COUNT_COLUMNS),
        *(
            f"{name}_{metric} double"
            for name in vocabularies
            for metric in METRIC_COLUMNS
        ),
    ]
    input_df = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", f"{lang_expr} AS lang", "text"
    )
    return map_texts(input_df, compute_batch_metrics, ", ".join(fields))


def _compute_counts(texts: pa.Array, words: DictionaryEncodedWords) -> Columns:
    texts = texts.fill_null("")
    lengths = pc.utf8_length(words.distinct).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(lengths[words.codes], words.offsets),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: DictionaryEncodedWords) -> np.ndarray:
    shingles, offsets = words.shingles(REPEAT_WINDOW_WORDS)
    text_indices = offsets_to_parent_indices(offsets)
    keys = shingles + text_indices.astype(np.uint64) * GOLDEN_GAMMA
    order = keys.argsort()
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated = np.union1d(order[duplicates], order[duplicates + 1])
    # Avoid double counting: exclude words covered by the next repeated shingle in the same text.
    word_counts = np.full(len(repeated), REPEAT_WINDOW_WORDS)
    same_text = np.diff(text_indices[repeated]) == 0
    word_counts[:-1][same_text] = np.minimum(np.diff(repeated), REPEAT_WINDOW_WORDS)[
        same_text
    ]
    return segment_sums(word_counts, repeated.searchsorted(offsets))


def _relative_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's windowed token entropy divided by its maximum (no repeated tokens)."""
    windows_per_text = -(-np.diff(offsets) // ENTROPY_WINDOW_TOKENS)
    window_indices = concat_ranges(np.zeros_like(windows_per_text), windows_per_text)
    starts = (
        np.repeat(offsets[:-1], windows_per_text)
        + window_indices * ENTROPY_WINDOW_TOKENS
    )
    window_offsets = np.append(starts, len(ids))
    token_runs = run_offsets(
        np.sort(offsets_to_parent_indices(window_offsets).astype(np.int64) << 32 | ids)
    )

    def sum_n_log_n(runs: np.ndarray) -> np.ndarray:
        sizes = np.diff(runs)
        return segment_sums(sizes * np.log2(sizes), runs.searchsorted(offsets))

    max_bits = sum_n_log_n(window_offsets)
    return np.divide(
        max_bits - sum_n_log_n(token_runs),
        max_bits,
        out=np.zeros_like(max_bits),
        where=max_bits > 0,
    )
