"""Dictionary encoding of the words in a batch of texts, so each distinct word is processed once."""

from array import array
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
)

# Enough for about 340,000 words of typical text.
CACHE_BYTES = 12 * 2**20
MAX_CACHED_WORD_LENGTH = 48
# Words use several times more memory as Python objects than in an Arrow array.
PYTHON_WORD_BATCH_SIZE = 4096

_CACHE_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_ENTRY_OFFSET_BYTES = 8


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Words stored as `codes` that index into `distinct`, with `offsets` marking text boundaries."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        counts = segment_sums(
            is_word, lengths_to_offsets(parts.value_lengths().to_numpy())
        )
        return cls.of(parts.flatten().filter(is_word), lengths_to_offsets(counts))

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each `shingle_size`-word shingle, in order, and the per-text offsets.

        A shorter text, even an empty one, produces a single hash of all its words.
        """
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self._utf8()), np.uint64)[
            self.codes
        ]
        lengths = np.maximum(self.counts, shingle_size)
        padded = np.insert(
            hashes, np.repeat(self.offsets[1:], lengths - self.counts), 0
        )
        rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(rolling_hashes)]
            )
        shingle_counts = lengths - shingle_size + 1
        return mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(lengths)[:-1], shingle_counts)
            ]
        ), lengths_to_offsets(shingle_counts)

    def tokens(self, cache: "TokenCache") -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-text offsets."""
        packed = self.packed_tokens(cache).to_pylist()
        lengths = np.fromiter(map(len, packed), np.int64) // np.int32().itemsize
        return np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)

    def packed_tokens(self, cache: "TokenCache") -> pa.BinaryArray:
        """Return the token ids of each text, packed as 32-bit integers."""
        ids_by_word = cache.lookup(self.distinct).take(self.codes)
        return pc.binary_join(to_list_array(ids_by_word, self.offsets), b"")

    def _utf8(self) -> np.ndarray:
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)


class TokenCache:
    """Caches the token ids that `encode` returns for each word, packed as 32-bit integers.

    The size is capped at CACHE_BYTES, regardless of the number of tokens per word. Frequent words
    tend to appear early, so a full cache evicts its newest entries.

    `encode` must not reference the cache's owner. The reference cycle would keep both alive in a
    reused worker while the next job allocates its own memory.
    """

    def __init__(self, encode: Callable[[pa.StringArray], pa.BinaryArray]) -> None:
        self._encode = encode
        self._entries = pa.RecordBatch.from_pylist([], _CACHE_ENTRY_SCHEMA)

    def __getitem__(self, word: str) -> bytes:
        return self.lookup(pa.array([word]))[0].as_py()

    def lookup(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed ids of distinct `words`. Each call scans the cache, so batch lookups."""
        words = words.cast(pa.string())
        cached_entries = self._entries.filter(pc.is_in(self._entries["word"], words))
        uncached_words = words.filter(
            pc.invert(pc.is_in(words, cached_entries["word"]))
        )
        new_entries = pa.record_batch(
            [uncached_words, self._encode(uncached_words)], schema=_CACHE_ENTRY_SCHEMA
        )
        self._add(
            new_entries.filter(
                pc.less_equal(pc.utf8_length(uncached_words), MAX_CACHED_WORD_LENGTH)
            )
        )
        entries = pa.concat_batches([cached_entries, new_entries])
        return entries["ids"].take(pc.index_in(words, entries["word"]))

    def _add(self, new_entries: pa.RecordBatch) -> None:
        old_entries = self._entries
        if old_entries.nbytes + new_entries.nbytes > CACHE_BYTES:
            old_entries = _truncate_to_byte_limit(old_entries, CACHE_BYTES * 3 // 4)
        self._entries = pa.concat_batches(
            [
                old_entries,
                _truncate_to_byte_limit(new_entries, CACHE_BYTES - old_entries.nbytes),
            ]
        )


def map_words(
    func: Callable[[str], object], words: pa.StringArray, data_type: pa.DataType
) -> pa.Array:
    """Apply `func` to each word and return the results as an array of `data_type`."""
    chunks = [
        pa.array(
            map(func, words.slice(start, PYTHON_WORD_BATCH_SIZE).to_pylist()), data_type
        )
        for start in range(0, len(words), PYTHON_WORD_BATCH_SIZE)
    ]
    return pa.chunked_array(chunks, data_type).combine_chunks()


def create_word_token_cache(encode: Callable[[str], list[int]]) -> TokenCache:
    """Create a cache for a tokenizer that encodes one word at a time."""
    return TokenCache(
        lambda words: map_words(
            lambda word: pack_token_ids(encode(word)), words, pa.binary()
        )
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _truncate_to_byte_limit(entries: pa.RecordBatch, max_bytes: int) -> pa.RecordBatch:
    sizes = sum(pc.binary_length(column).to_numpy() for column in entries.columns)
    return entries.slice(
        0, np.cumsum(sizes + _ENTRY_OFFSET_BYTES).searchsorted(max_bytes, "right")
    )
