"""Byte-pair encoding and decoding with the vocabulary of a public `tokenizer.json` file."""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.functions.expressions import identifier
from txnflow.llm.arrays import lengths_to_offsets, segment_sums, to_list_array
from txnflow.llm.batches import Columns, map_batches, map_texts
from txnflow.llm.pieces import BYTE_CHARACTERS, PreTokenizer, get_tokenizer_steps
from txnflow.llm.words import (
    TokenCache,
    DictionaryEncodedWords,
    map_words,
    create_word_token_cache,
)

DECODE_BATCH_ROWS = 512

# Sentinel for both ends of the symbol list, and for symbols merged into their left neighbour.
_NO_SYMBOL = -1
# Prefix that distinguishes a special token from an identical piece. It is not in BYTE_CHARACTERS.
_SPECIAL_TOKEN_MARKER = " "
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class BpeModel:
    """A byte-level BPE model. Ids `a` and `b` merge into `merged[rank]` at rank `ranks[a][b]`."""

    ids: dict[str, int]
    ranks: list[dict[int, int]]
    merged: list[int]
    word_end: str
    special_tokens: re.Pattern
    splitter: PreTokenizer
    spellings: pa.BinaryArray
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read a `tokenizer.json`. Only the caller's machine needs the file."""
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        added_tokens = config["added_tokens"]
        ids = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        # The extra last entry stays empty so that indexing with _NO_SYMBOL (-1) finds no merges.
        ranks = [{} for _ in range(max(ids.values()) + 2)]
        for rank, (a, b) in enumerate(merges):
            ranks[ids[a]][ids[b]] = rank
        return cls(
            ids,
            ranks,
            merged=[ids[a + b] for a, b in merges],
            word_end=model.get("end_of_word_suffix") or "",
            special_tokens=re.compile(
                f"({'|'.join(map(re.escape, specials)) or '(?!)'})"
            ),
            splitter=PreTokenizer(config, Tokenizer.from_str(config_json)),
            spellings=_build_decode_table(ids, as_bytes=config["decoder"] is not None),
            separator=b"" if config["decoder"] else b" ",
        )

    def merge(self, piece: str) -> list[int]:
        """Apply BPE merges to an n-byte piece and return its token ids, in O(n log n) time.

        Symbols are stored in a doubly linked list. A priority queue holds the candidate pairs,
        ordered by rank and then by position. Stale entries, whose position no longer starts a pair
        with that rank, are skipped.
        """
        ids = self.ids
        ranks = self.ranks
        merged = self.merged
        size = len(piece) + 2
        last_id = ids[piece[-1] + self.word_end]
        symbols = [_NO_SYMBOL, *map(ids.__getitem__, piece[:-1]), last_id, _NO_SYMBOL]
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 1)]
        queue = [
            rank * size + pos
            for pos in range(1, len(piece))
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, pos = entry // size, entry % size
            removed_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[removed_pos]) != rank:
                continue
            symbol = symbols[pos] = merged[rank]
            symbols[removed_pos] = _NO_SYMBOL
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(queue, rank * size + left)
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(queue, rank * size + pos)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    @cached_property
    def chunk_cache(self) -> TokenCache:
        """Token cache for text chunks. Like the model, it is reused across a worker's tasks."""
        # Use a copy without the cache to avoid a reference cycle.
        model = replace(self)
        piece_cache = create_word_token_cache(model._encode_piece)

        def encode_chunks(chunks: pa.StringArray) -> pa.BinaryArray:
            pieces = map_words(model._pieces, chunks, pa.list_(pa.string()))
            return DictionaryEncodedWords.of(
                pieces.flatten(), pieces.offsets.to_numpy()
            ).packed_tokens(piece_cache)

        return TokenCache(encode_chunks)

    def _pieces(self, chunk: str) -> list[str]:
        first, *rest = self.special_tokens.split(chunk)
        pieces = self.splitter.pieces(first)
        for special, text in batched(rest, 2):
            pieces += [_SPECIAL_TOKEN_MARKER + special, *self.splitter.pieces(text)]
        return pieces

    def _encode_piece(self, piece: str) -> list[int]:
        return (
            [self.ids[piece[1:]]]
            if piece[0] == _SPECIAL_TOKEN_MARKER
            else self.merge(piece)
        )


class BpeCodec:
    """Encodes and decodes Arrow batches on executors using a broadcast model."""

    def __init__(self, spark: SparkSession, model: BpeModel) -> None:
        self._shared = spark.sparkContext.broadcast(model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            *_split_at_whitespace(texts).tokens(self._shared.value.chunk_cache)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        model = self._shared.value
        ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(model.spellings))
        counts = segment_sums(
            in_vocab,
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        token_bytes = to_list_array(
            model.spellings.take(ids[in_vocab]), lengths_to_offsets(counts)
        )
        joined = pc.binary_join(token_bytes, model.separator)
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode(
    docs: DataFrame,
    model: BpeModel,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Return the `keep` columns and token `ids` for each row, in order and without a shuffle.

    Texts are never truncated and no special tokens are added, but a special token that appears in
    the text is encoded as its own id. Null or empty text produces no ids. With `round_trip`, the
    result of decoding the ids is added as `decoded`. Output columns replace any `keep` columns with
    the same name.
    """
    codec = BpeCodec(docs.sparkSession, model)
    output_types = {
        "ids": "array<int>",
        **({"decoded": "string"} if round_trip else {}),
    }
    passthrough_df = docs.select(*map(identifier, keep)).drop(*output_types)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.encode(batch["text"])
        return {
            "kept": batch["kept"],
            "ids": ids,
            "decoded": round_trip and codec.decode(ids),
        }

    input_df = docs.select(
        F.struct(*map(identifier, passthrough_df.columns)).alias("kept"), "text"
    )
    column_types = {
        "kept": f"struct<{passthrough_df.schema.toNullable().toDDL()}>",
        **output_types,
    }
    schema = ", ".join(map(" ".join, column_types.items()))
    return map_texts(input_df, encode_batch, schema).select("kept.*", *output_types)


def decode(encoded_df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode the `ids` of each row and return `doc_id` and `text`.

    Tokens are concatenated as bytes if the tokenizer has a byte-level decoder, and joined verbatim
    with spaces if it has no decoder. Special tokens are preserved. Null and unknown ids are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = BpeCodec(encoded_df.sparkSession, model)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start in range(0, len(batch), DECODE_BATCH_ROWS):
            rows = batch.slice(start, DECODE_BATCH_ROWS)
            yield {"doc_id": rows["doc_id"], "text": codec.decode(rows["ids"])}

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batch, "doc_id long, text string"
    )


def _split_at_whitespace(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts into chunks at the start of each whitespace run, a boundary no piece crosses."""
    texts = texts.fill_null("").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts] = ~np.isin(data[space_starts - 2], _WIDE_SPACE_BYTES)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return DictionaryEncodedWords.of(chunks, boundaries.searchsorted(offsets))


def _build_decode_table(ids: dict[str, int], as_bytes: bool) -> pa.BinaryArray:
    """Build a lookup table from token id to decoded bytes."""
    char_to_byte = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}
    table = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        is_byte_level = as_bytes and char_to_byte.keys() >= set(token)
        table[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(table, pa.binary())


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    steps = get_tokenizer_steps(config, "pre_tokenizer")
    decoders = {step["type"] for step in get_tokenizer_steps(config, "decoder")}
    token_options = ("single_word", "lstrip", "rstrip")
    checks = {
        "is not BPE": model.get("type") != "BPE",
        "is not byte-level": not any(step.get("type") == "ByteLevel" for step in steps),
        "puts a space before the text": any(
            step.get("add_prefix_space") for step in steps
        ),
        "drops or skips merges": model.get("dropout") or model.get("ignore_merges"),
        "marks continued words": model.get("continuing_subword_prefix"),
        "has another decoder": decoders - {"ByteLevel"},
        "has added tokens that depend on their context": any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the tokenizer {', and '.join(errors)}")
