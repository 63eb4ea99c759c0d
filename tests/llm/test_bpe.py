import json
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    random_text,
    records,
    table,
    with_conflicting_columns,
)
from txnflow.llm import bpe, queries
from txnflow.llm.corpus import resolve_tokenizer_path
from txnflow.llm.words import pack_token_ids

# Synthetic edge cases for normalization, pre-tokenization and BPE merges.
FRAGMENTS = [
    *[
        "aaaaaaa",
        "It's",
        "'ll",
        "'",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "ß",
        "ǅ",
        "²Ⅷ3",
        "漢字",
        "😀",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u200b",
    ],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "</w>",
        "!!!",
        "\x00",
        "…",
        "»",
    ],
]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    return [
        None,
        "",
        *fuzzed_texts,
        fuzzed_texts[0],
        "ab" * 50_000,
        random_text(0, 300_000),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    texts = edge_case_texts()
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    model = bpe.BpeModel.from_file(resolve_tokenizer_path(name))
    encoded = records(bpe.encode(documents(spark, texts), model))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row["ids"] for row in encoded] == expected

    ids_df = table(spark, "doc_id long, ids array<int>", enumerate(expected))
    decoded = [row["text"] for row in records(bpe.decode(ids_df, model))]
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    if reference.decoder:
        assert decoded == [text or "" for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_latin_character_tokenization_matches_tokenizers_library(name):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    model = bpe.BpeModel.from_file(resolve_tokenizer_path(name))
    for character in map(chr, range(0x300)):
        text = character.join(["a", "!", "1", " ", "", "'S", ""])
        assert model.chunk_cache[text] == pack_token_ids(
            reference.encode(text, add_special_tokens=False).ids
        )


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    model = bpe.BpeModel.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    rows = [(0, None), (1, [model.ids["a"], None, -5, 10**6]), (None, [model.ids["Ã"]])]
    decoded = records(
        bpe.decode(table(spark, "doc_id long, ids array<int>", rows), model)
    )
    assert [row["text"] for row in decoded] == ["", "a", "\ufffd"]


def test_handles_conflicting_columns_and_empty_input(spark):
    model = queries.word_tokenizer()
    docs = with_conflicting_columns(documents(spark, ["a", None]), "ids", "kept")
    assert records(bpe.encode(docs, model, keep=docs.columns)) == [
        {"doc_id": 0, "text": "a", "kept": "extra", "ids": [model.ids["a</w>"]]},
        {"doc_id": 1, "text": None, "kept": "extra", "ids": []},
    ]
    assert records(bpe.decode(bpe.encode(documents(spark, []), model), model)) == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        resolve_tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="drops or skips merges"):
        bpe.BpeModel.from_file(tmp_path / "tokenizer.json")


def test_sample_digests_match_tokenizers_library(spark, sample_dir, sample_docs):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_TOKENIZER)))
    results = records(queries.token_round_trip(spark, sample_dir))
    for result, doc in zip(results, sample_docs, strict=True):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        assert result == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            "decoded_sha256": sha256(reference.decode(ids, False).encode()).hexdigest(),
        }
