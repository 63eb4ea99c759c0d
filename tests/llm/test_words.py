import gc
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from txnflow.llm.fertility import Vocabulary
from txnflow.llm.queries import word_tokenizer
from txnflow.llm.words import DictionaryEncodedWords


@pytest.fixture
def held_bytes():
    """Yield a function that reports net bytes allocated by Python and Arrow. Disables cyclic GC."""
    # Arrow imports pandas when it builds its first array, so trigger that before measuring.
    pa.array([""])
    gc.collect()
    gc.disable()
    tracemalloc.start()
    baseline_bytes = pa.total_allocated_bytes()
    yield lambda: tracemalloc.get_traced_memory()[
        0
    ] + pa.total_allocated_bytes() - baseline_bytes
    tracemalloc.stop()
    gc.enable()


def wasteful(word: str) -> list[int]:
    return list(word.encode()) * 100


def test_cache_stays_bounded_and_correct_with_many_tokens_per_word(held_bytes):
    vocabulary = Vocabulary(wasteful, "", np.ones(256, bool))
    for start in [*range(0, 20_000, 500), 0, 19_500]:
        words = [str(number) for number in range(start, start + 600)]
        ids, _ = DictionaryEncodedWords.split(pa.array([" ".join(words)])).tokens(
            vocabulary.cache
        )
        assert ids.tolist() == [token for word in words for token in wasteful(word)]
    assert held_bytes() < 16 * 2**20


def test_caches_short_words_but_not_long_words():
    encode_calls, long_word = [], "x" * 49
    vocabulary = Vocabulary(
        lambda word: encode_calls.append(word) or [len(word)], "", np.ones(50, bool)
    )
    for _ in range(2):
        ids, offsets = DictionaryEncodedWords.split(
            pa.array([f"a {long_word} a", None, "bb"])
        ).tokens(vocabulary.cache)
        assert (ids.tolist(), offsets.tolist()) == ([1, 49, 1, 2], [0, 3, 3, 4])
    assert encode_calls == ["a", long_word, "bb", long_word]


@pytest.mark.parametrize(
    ("load", "cache"),
    [
        (lambda: Vocabulary(wasteful, "", np.ones(256, bool)), "cache"),
        (word_tokenizer, "chunk_cache"),
    ],
)
def test_tokenizer_and_cache_are_freed_without_cyclic_gc(held_bytes, load, cache):
    tokenizer = load()
    DictionaryEncodedWords.split(pa.array(["some words<|endoftext|>"])).tokens(
        getattr(tokenizer, cache)
    )
    weak_refs = weakref.ref(tokenizer), weakref.ref(getattr(tokenizer, cache))
    del tokenizer
    assert [ref() is None for ref in weak_refs] == [True, True]
