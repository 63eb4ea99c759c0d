import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    random_text,
    records,
    table,
    with_conflicting_columns,
    random_words,
)
from txnflow.llm.fingerprints import (
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
    with_signature,
)


def compute_similarities(spark, pairs, scheme=OrderMinHash()) -> list[float]:
    rows = [(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)]
    pairs_df = table(spark, "doc_id long, a string, b string", rows)
    for column in "ab":
        pairs_df = with_signature(pairs_df, column, column, scheme)
    return [
        r["x"]
        for r in records(
            pairs_df.selectExpr("doc_id", f"{signature_similarity('a', 'b')} AS x")
        )
    ]


def estimate_collision_probability(
    first: list[str], second: list[str], scheme: OrderMinHash
) -> float:
    """Estimate the Order MinHash collision probability, using a new random permutation per trial."""

    def number_kmer_occurrences(words: list[str]) -> list[tuple]:
        counts, kmers = Counter(), []
        for i in range(len(words) - scheme.k + 1):
            kmer = tuple(words[i : i + scheme.k])
            kmers.append((kmer, counts[kmer]))
            counts[kmer] += 1
        return kmers

    def select_min_kmers(kmers: list[tuple], ranks: dict) -> list[tuple]:
        min_indices = sorted(range(len(kmers)), key=lambda i: ranks[kmers[i]])[
            : scheme.tuple_size
        ]
        return [kmers[i][0] for i in sorted(min_indices)]

    rng = random.Random(0)
    a = number_kmer_occurrences(first)
    b = number_kmer_occurrences(second)
    trials = (defaultdict(rng.random) for _ in range(3000))
    return np.mean(
        [select_min_kmers(a, ranks) == select_min_kmers(b, ranks) for ranks in trials]
    )


EDITS = {
    "replaced quarter": lambda words: (
        words,
        words[:300] + random_words(-1 - len(words[0]), 100, ["q", "z"]),
    ),
    "swapped halves": lambda words: (words, words[200:] + words[:200]),
    "repeated": lambda words: (words[:40] * 10, words[:40] * 7),
}


@pytest.mark.parametrize("edit", EDITS)
@pytest.mark.parametrize(
    "scheme", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, slots=32)]
)
def test_similarity_matches_independent_permutation_estimate(spark, edit, scheme):
    pairs = [EDITS[edit]([f"{seed}-{i}" for i in range(400)]) for seed in range(80)]
    expected = estimate_collision_probability(*pairs[0], scheme)
    assert expected < 0.6
    assert np.mean(compute_similarities(spark, pairs, scheme)) == pytest.approx(
        expected, abs=0.04
    )


def test_short_text_similarity_is_order_sensitive(spark):
    words = random_words(0, 16)
    same, swapped, other = compute_similarities(
        spark,
        [(words, words), (words, words[8:] + words[:8]), (words, random_words(1, 16))],
    )
    assert (same, other) == (1, 0)
    assert 0.15 < swapped < 0.65


@pytest.mark.parametrize(("first", "count"), [(0x4E00, 500), (0x30, 10), (0x1F600, 60)])
def test_text_without_spaces_is_compared_by_character(spark, first, count):
    alphabet = [chr(first + i) for i in range(count)]
    text, unrelated = (
        "".join(random_words(seed, 1000, alphabet))[:2000] for seed in (0, 1)
    )
    variants = [
        f"{text[:1000]}x{text[1001:]}",
        f"x{text}",
        text[1000:] + text[:1000],
        unrelated,
    ]
    replaced, shifted, swapped, other = compute_similarities(
        spark, [([text], [v]) for v in variants]
    )
    assert min(replaced, shifted) > 0.9
    assert 0.25 < swapped < 0.75
    assert other < 0.05


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    other_ending = f"{long_text[:700_000]} {random_text(1, 100_000)}"
    texts = [None, "", " \n", "one", "one ", "a " * 5000, long_text, other_ending]
    docs = with_conflicting_columns(documents(spark, texts), "signature", "_kmers")
    signatures_df = with_signature(docs)
    assert signatures_df.columns == docs.columns
    results = records(
        signatures_df.selectExpr("*", f"{signature_to_hex('signature')} AS hex").drop(
            "text"
        )
    )
    fingerprints = [result["hex"] for result in results]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
    ]
    assert all(
        len(r["hex"]) == 8 * len(r["signature"]) and r["_kmers"] == "extra"
        for r in results
    )
    assert with_signature(documents(spark, [])).count() == 0
