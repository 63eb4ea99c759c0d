"""Exact corpus-wide document frequencies of word shingles.

A posting holds the term frequency of one shingle in one document. Postings are hash-partitioned
into buckets by shingle, counted, then repartitioned by document. They are shuffled as arrays, at
about ten bytes per posting, and the bucket count scales with the corpus so each fits in memory.

Most shingles are private (unique to one document). They cannot match, so only their total is in
the second shuffle. Hot shingles, those frequent enough to skew a bucket, are counted up front with
a regular aggregation, and their postings are partitioned by document from the start.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnflow.llm.arrays import (
    from_list_array,
    mix64,
    offsets_to_parent_indices,
    run_offsets,
    segment_sums,
    to_list_array,
)
from txnflow.llm.batches import Columns, map_groups, map_texts
from txnflow.llm.words import DictionaryEncodedWords
from txnflow.scaling.sizing import get_shuffle_partitions

BUCKET_TEXT_BYTES_CONF = "spark.txnflow.shingleBucketBytes"
# Bytes of input text per bucket, which yields about a million postings.
DEFAULT_BUCKET_TEXT_BYTES = 8 * 2**20
# A shingle is hot at one posting per this many bytes of bucket text, a tenth of bucket capacity.
TEXT_BYTES_PER_HOT_POSTING = 64
SAMPLED_POSTINGS_PER_HOT_SHINGLE = 32
# Hot shingles beyond this limit are counted in their buckets, so their counts are still exact.
MAX_HOT_SHINGLES = 2**20

# Sentinel shingle whose posting carries a document's total tf. It is treated as a hot shingle.
_TOTAL = 0
_POSTINGS_SCHEMA = "bucket long, doc_id array<long>, shingle array<long>, tf array<int>"
_PROFILE_SCHEMA = """doc_id long, shingles array<long>, weights array<float>, dfs array<long>,
    private double"""


@dataclass(frozen=True)
class _HotShingles:
    """Hot shingles in ascending order, with their document frequencies."""

    shingles: np.ndarray
    dfs: np.ndarray

    def df_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the document frequency of each of `shingles`, or 0 if it is not hot."""
        indices = np.minimum(
            self.shingles.searchsorted(shingles), len(self.shingles) - 1
        )
        return self.dfs[indices] * (self.shingles[indices] == shingles)


def idf(doc_freqs: np.ndarray | int, n_documents: int) -> np.ndarray:
    """Return the inverse document frequency 1 + log(N / df) / log(N), between 1 and 2.

    Without the added 1, the shingles shared by a large cluster of near duplicates would have
    negligible weight relative to each copy's few edits, so the most duplicated texts would be missed.
    """
    return 1 + np.log(max(n_documents, 1) / doc_freqs) / math.log(max(n_documents, 2))


def build_shingle_profiles(
    docs: DataFrame, shingle_size: int, min_shared_fraction: float
) -> DataFrame:
    """Build a profile for each document that shares at least `min_shared_fraction` of its weight.

    The remaining documents cannot reach that similarity with any other. A profile has the `doc_id`,
    the sorted shared `shingles` with their TF-IDF `weights` and `dfs`, and the `private` weight of
    the rest. Shingles are `shingle_size` lowercased words, and tf is 1 + floor(log2(occurrences)).
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    n_documents, text_bytes = docs.selectExpr(
        "count(DISTINCT doc_id)", "coalesce(sum(octet_length(text)), 0) + 8 * count(*)"
    ).first()
    bucket_bytes = int(
        spark.conf.get(BUCKET_TEXT_BYTES_CONF, str(DEFAULT_BUCKET_TEXT_BYTES))
    )
    n_buckets = max(get_shuffle_partitions(spark), math.ceil(text_bytes / bucket_bytes))
    hot_shingles_bc = spark.sparkContext.broadcast(
        _find_hot_shingles(
            docs, shingle_size, n_documents, bucket_bytes / TEXT_BYTES_PER_HOT_POSTING
        )
    )
    bucketed_postings = map_texts(
        docs,
        lambda batch: _partition_postings(
            batch, shingle_size, hot_shingles_bc.value, n_buckets
        ),
        _POSTINGS_SCHEMA,
    )
    counted_postings = map_groups(
        bucketed_postings,
        ["bucket"],
        lambda table: _add_document_frequencies(
            table, hot_shingles_bc.value, n_buckets
        ),
        f"{_POSTINGS_SCHEMA}, df array<long>",
    )
    return map_groups(
        counted_postings,
        ["bucket"],
        lambda table: _assemble_profiles(table, n_documents, min_shared_fraction),
        _PROFILE_SCHEMA,
    )


def _build_postings(
    batch: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their term frequencies, and the per-text offsets."""
    lowercased = pc.utf8_lower(batch["text"])
    hashes, offsets = DictionaryEncodedWords.split(lowercased).shingles(shingle_size)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_bounds = run_offsets(hashes, offsets_to_parent_indices(offsets))
    _, bit_lengths = np.frexp(np.diff(run_bounds))
    return (
        hashes[run_bounds[:-1]].view(np.int64),
        bit_lengths,
        run_bounds.searchsorted(offsets),
    )


def _find_hot_shingles(
    docs: DataFrame, shingle_size: int, n_documents: int, min_hot_doc_freq: float
) -> _HotShingles:
    """Detect hot shingles in a sample, then count them exactly. Sampling only affects partitioning."""
    candidates = np.array([_TOTAL])
    if n_documents >= min_hot_doc_freq:
        fraction = min(1.0, SAMPLED_POSTINGS_PER_HOT_SHINGLE / min_hot_doc_freq)
        sampled_shingles = map_texts(
            docs.sample(fraction, seed=0),
            lambda batch: {"shingle": _build_postings(batch, shingle_size)[0]},
            "shingle long",
        )
        frequent_shingles = (
            sampled_shingles.groupBy("shingle")
            .count()
            .filter(f"count >= {fraction * min_hot_doc_freq / 2}")
        )
        top_shingles = frequent_shingles.orderBy("count", ascending=False).limit(
            MAX_HOT_SHINGLES
        )
        candidates = np.union1d(
            candidates, top_shingles.toArrow()["shingle"].to_numpy()
        )
    doc_freqs = np.where(candidates == _TOTAL, n_documents, 0)
    if len(candidates) > 1:
        candidates_bc = docs.sparkSession.sparkContext.broadcast(candidates)

        def count_candidates(batch: pa.RecordBatch) -> Columns:
            shingles, _, _ = _build_postings(batch, shingle_size)
            indices = candidates_bc.value.searchsorted(shingles)
            matched_indices = indices[
                candidates_bc.value.take(indices, mode="clip") == shingles
            ]
            return dict(
                zip(("place", "df"), np.unique(matched_indices, return_counts=True))
            )

        counts = (
            map_texts(docs, count_candidates, "place long, df long")
            .groupBy("place")
            .sum("df")
            .toArrow()
        )
        doc_freqs[counts[0].to_numpy()] = np.minimum(counts[1].to_numpy(), n_documents)
    return _HotShingles(candidates, doc_freqs)


def _partition_postings(
    batch: pa.RecordBatch, shingle_size: int, hot_shingles: _HotShingles, n_buckets: int
) -> Columns:
    shingles, term_freqs, offsets = _build_postings(batch, shingle_size)
    doc_ids = batch["doc_id"].to_numpy()
    postings = {
        "doc_id": np.concatenate([doc_ids, np.repeat(doc_ids, np.diff(offsets))]),
        "shingle": np.concatenate([np.full_like(doc_ids, _TOTAL), shingles]),
        "tf": np.concatenate(
            [segment_sums(term_freqs, offsets).astype(term_freqs.dtype), term_freqs]
        ),
    }
    partition_keys = np.where(
        hot_shingles.df_of(postings["shingle"]), postings["doc_id"], postings["shingle"]
    )
    return _pack_postings(postings, partition_keys, n_buckets)


def _add_document_frequencies(
    table: pa.Table, hot_shingles: _HotShingles, n_buckets: int
) -> Columns:
    """Add `df` to one bucket's postings, drop the private ones, and rebucket by document."""
    postings = _unpack_postings(table)
    order = postings["shingle"].argsort()
    duplicate_indices = np.flatnonzero(np.diff(postings["shingle"][order]) == 0)
    keep_mask = hot_shingles.df_of(postings["shingle"]) > 0
    keep_mask[order[duplicate_indices]] = keep_mask[order[duplicate_indices + 1]] = True
    postings = _select_postings(postings, keep_mask)

    # Deduplicate on (doc_id, shingle), since duplicate input rows emit duplicate postings.
    postings = _select_postings(
        postings, np.lexsort([postings[c] for c in ("tf", "shingle", "doc_id")])
    )
    postings = _select_postings(
        postings, run_offsets(postings["doc_id"], postings["shingle"])[1:] - 1
    )
    _, inverse, doc_freqs = np.unique(
        postings["shingle"], return_inverse=True, return_counts=True
    )
    postings["df"] = np.maximum(
        doc_freqs[inverse], hot_shingles.df_of(postings["shingle"])
    )
    postings = _select_postings(
        postings, (postings["df"] > 1) | (postings["shingle"] == _TOTAL)
    )
    return _pack_postings(postings, postings["doc_id"], n_buckets)


def _assemble_profiles(
    table: pa.Table, n_documents: int, min_shared_fraction: float
) -> Columns:
    """Build the profiles of the documents in one bucket."""
    postings = _unpack_postings(table)
    postings = _select_postings(
        postings, np.lexsort([postings["shingle"], postings["doc_id"]])
    )
    is_total = postings["shingle"] == _TOTAL
    totals = _select_postings(postings, is_total)
    shared = _select_postings(postings, ~is_total)
    offsets = np.append(
        shared["doc_id"].searchsorted(totals["doc_id"]), len(shared["doc_id"])
    )

    weights = (shared["tf"] * idf(shared["df"], n_documents)).astype(np.float32)
    shared_weight = segment_sums(weights, offsets)
    private_weight = (totals["tf"] - segment_sums(shared["tf"], offsets)) * idf(
        1, n_documents
    )
    profiles = {
        "doc_id": pa.array(totals["doc_id"]),
        "shingles": to_list_array(shared["shingle"], offsets),
        "weights": to_list_array(weights, offsets),
        "dfs": to_list_array(shared["df"], offsets),
        "private": pa.array(private_weight),
    }
    keep_mask = pa.array(
        shared_weight >= min_shared_fraction * (shared_weight + private_weight)
    )
    return {name: column.filter(keep_mask) for name, column in profiles.items()}


def _pack_postings(
    postings: dict[str, np.ndarray], partition_keys: np.ndarray, n_buckets: int
) -> Columns:
    """Hash-partition postings by key into one row of arrays per non-empty bucket."""
    bucket_ids = (mix64(partition_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = bucket_ids.argsort(kind="stable")
    offsets = run_offsets(bucket_ids[order])
    columns = {
        name: to_list_array(values[order], offsets) for name, values in postings.items()
    }
    return {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **columns}


def _unpack_postings(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: from_list_array(table[name])[0]
        for name in table.column_names
        if name != "bucket"
    }


def _select_postings(
    postings: dict[str, np.ndarray], selection: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[selection] for name, values in postings.items()}
