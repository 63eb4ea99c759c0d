import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    random_text,
    records,
    table,
    with_conflicting_columns,
    random_words,
    tokenize_words,
)
from txnflow.llm import queries
from txnflow.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from txnflow.llm.shingles import BUCKET_TEXT_BYTES_CONF
from txnflow.llm.weighted_minhash import WeightedSampler


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingle_counts = []
    for text in texts:
        words = tokenize_words(text.lower())
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    inverted_index = defaultdict(list)
    for doc, shingles in enumerate(shingle_counts):
        for shingle in shingles:
            inverted_index[shingle].append(doc)
    idf = {
        s: 1 + math.log(len(texts) / len(docs), len(texts))
        for s, docs in inverted_index.items()
    }
    vectors = [
        {s: n.bit_length() * idf[s] for s, n in shingles.items()}
        for shingles in shingle_counts
    ]
    totals = [sum(vector.values()) for vector in vectors]
    cluster_ids = list(range(len(texts)))
    for a, b in {
        p
        for docs in set(map(tuple, inverted_index.values()))
        for p in combinations(docs, 2)
    }:
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        if intersection >= (0.8 - 1e-9) * (totals[a] + totals[b] - intersection):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_texts() -> list[str]:
    """Generate near duplicates by replacing a few words of an original or of an earlier variant."""
    rng, texts = random.Random(0), []
    for seed, size in enumerate([90, 20, 5, 2, 2, 2, 1, 1]):
        variants = [random_words(seed, 120)]
        while len(variants) < size:
            edited = list(rng.choice([variants[0], rng.choice(variants)]))
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(0, 120, 6)] = rng.choice(["one", "two"])
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [3, 40, 900])
def test_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    features = rng.integers(-(2**63), 2**63, size)
    weights_a, weights_b = rng.uniform(0.1, 5, (2, size))
    sampler = WeightedSampler(4000)
    collision_rate = np.mean(
        sampler.sample(features, weights_a) == sampler.sample(features, weights_b)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.03)


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    results = records(cluster_near_duplicates(documents(spark, texts)))
    expected = brute_force_clusters(texts)
    assert 10 < len(set(expected)) < 100
    assert [(r["class_id"], r["class_size"], r["kept"]) for r in results] == [
        (cluster_id, expected.count(cluster_id), cluster_id == doc)
        for doc, cluster_id in enumerate(expected)
    ]


def test_hot_shingles_and_oversized_buckets_do_not_affect_clusters(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_TEXT_BYTES_CONF, "3000")
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(session, texts), NearDuplicateConfig(block_shingles=300)
    )
    assert [
        result["class_id"] for result in records(clusters_df)
    ] == brute_force_clusters(texts)


def test_handles_edge_case_rows(splitting_spark):
    long_text = random_text(0, 300_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS"),
            (6, "two others"),
        ],
        *[
            (7, long_text),
            (8, f"{long_text} and more"),
            (9, random_text(1, 30)),
            (9, random_text(1, 30)),
        ],
        *[(None, "two words"), (2**62, "a " * 50), (-(2**62), "a " * 60)],
    ]
    docs = table(splitting_spark, "doc_id long, text string", rows)
    docs = with_conflicting_columns(docs, "class_id", "key", "row")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row["doc_id"] for row in records(deduped_df)] == [
        -(2**62),
        1,
        4,
        6,
        7,
        9,
        9,
        None,
    ]


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_handles_empty_and_single_document_input(spark, texts):
    results = records(cluster_near_duplicates(documents(spark, texts)))
    assert [result["kept"] for result in results] == [True] * len(texts)


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force_clusters([doc["text"] for doc in sample_docs])
    results = records(queries.near_duplicates(spark, sample_dir))
    assert [r["class_id"] for r in results] == [
        sample_docs[index]["doc_id"] for index in expected
    ]
