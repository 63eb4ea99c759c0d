"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are collapsed first. Each remaining text gets a banded signature of consistent
weighted samples. Texts that match in a band share an LSH bucket, where they are verified by exact
weighted Jaccard similarity. Clusters are the connected components of the verified edges.

Buckets are never capped and candidate pairs are never materialized. Each bucket is split into
tiles of bounded size, and a task compares the texts of a tile and emits only edges that merge
separate components. An oversized bucket is first compared against a pivot, its most typical text;
texts that match the pivot need not be compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.graph.components import connected_components
from txnflow.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)
from txnflow.llm.batches import Columns, map_batches, map_groups
from txnflow.llm.corpus import SHUFFLE_CLEANUP_CONF, anti_join_keys
from txnflow.llm.shingles import build_shingle_profiles
from txnflow.llm.weighted_minhash import WeightedSampler
from txnflow.scaling.joins import lookup
from txnflow.scaling.sizing import get_shuffle_partitions
from txnflow.session import default_settings
from txnflow.sources.scratch import ScratchDir, materialize

# Weights are float32, so a computed similarity may be below its true value by this much.
SIMILARITY_TOLERANCE = 1e-6

_VECTOR_SCHEMA = """doc_id long, shingles array<long>, weights array<float>, total double,
    typicality double, bands array<long>"""
_TILE_KEYS = ["bucket", "first_block", "second_block"]


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    Two texts are near duplicates if their similarity over shingles of `shingle_words` words is at
    least `threshold`. With the default `bands` and `band_size` (samples per band), a pair at the
    threshold collides in some band with probability 0.998, and a pair at 0.85 with 0.9999. A tile
    holds two blocks of texts, each with about `block_shingles` shingles; that setting does not
    affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_size: int = 6
    seed: int = 0
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_size, self.block_shingles)
        if min(sizes) < 1 or not SIMILARITY_TOLERANCE < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )


DEFAULT_CONFIG = NearDuplicateConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and a `kept` flag for each row of `docs`.

    A cluster is a set of transitively connected near duplicates. Its `class_id` is its smallest
    document id, and that document is kept. Case and whitespace differences are ignored. A text
    shorter than one shingle matches only its exact duplicates, and null, empty and blank texts are
    duplicates of each other.

    Rows with the same id form one document with all their shingles and get the same result. A row
    with a null id is never compared: it is kept, with a null `class_id`. Other columns are not
    read.
    """
    return (
        docs.select("doc_id")
        .join(_find_clusters(docs, config), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(class_id = doc_id, true) AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns."""
    duplicate_keys = (
        _find_clusters(docs, config)
        .filter("doc_id <> class_id")
        .selectExpr("doc_id AS key")
    )
    return anti_join_keys(docs, duplicate_keys, key="doc_id")


def _find_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return `class_id` and `class_size` for each `doc_id` in a non-singleton cluster."""
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch, default_settings(spark, SHUFFLE_CLEANUP_CONF):
        # Documents with no private shingles are exact duplicates if their 128-bit digests match.
        digest_expr = """concat_ws(' ',
            xxhash64(shingles, weights), xxhash64(weights, shingles), IF(private > 0, doc_id, NULL)
        )"""
        profiles = build_shingle_profiles(
            docs, config.shingle_words, config.threshold - SIMILARITY_TOLERANCE
        )
        profiles = scratch.store(profiles.selectExpr("*", f"{digest_expr} AS digest"))
        distinct_texts = scratch.store(
            profiles.groupBy("digest").agg(
                *aliased_columns(node="min(doc_id)", copies="count(*)")
            )
        )
        distinct_profiles = profiles.join(
            distinct_texts.selectExpr("node AS doc_id", "copies"), "doc_id"
        )
        vectors = scratch.store(
            map_batches(
                distinct_profiles.repartition(get_shuffle_partitions(spark), "doc_id"),
                lambda batch: _compute_signatures(batch, config),
                _VECTOR_SCHEMA,
            )
        )
        components = connected_components(
            scratch.store(_find_similarity_edges(vectors, config, scratch)), scratch
        )
        distinct_texts = scratch.store(
            distinct_texts.join(components, "node", "left").selectExpr(
                "digest", "node", "copies", "coalesce(leader, node) AS leader"
            )
        )
        clusters = distinct_texts.groupBy("leader").agg(
            *aliased_columns(class_id="min(node)", class_size="sum(copies)")
        )
        text_clusters = lookup(
            distinct_texts,
            clusters.filter("class_size > 1"),
            ["leader"],
            spread_by="node",
        )
        doc_clusters = lookup(
            profiles.select("doc_id", "digest"), text_clusters, ["digest"], "doc_id"
        )
        return materialize(doc_clusters.select("doc_id", "class_id", "class_size"))


def _compute_signatures(
    profiles: pa.RecordBatch, config: NearDuplicateConfig
) -> Iterator[Columns]:
    """Yield signatures for texts with enough shared weight, not counting their exact duplicates."""
    sampler = WeightedSampler(config.bands * config.band_size, config.seed)
    (shingles, offsets), (weights, _), (doc_freqs, _) = (
        from_list_array(profiles[name]) for name in ("shingles", "weights", "dfs")
    )
    total_weights = segment_sums(weights, offsets) + profiles["private"].to_numpy()
    is_shared = doc_freqs > np.repeat(profiles["copies"].to_numpy(), np.diff(offsets))
    private_weights = total_weights - segment_sums(weights * is_shared, offsets)
    is_candidate = (
        total_weights - private_weights
        >= (config.threshold - SIMILARITY_TOLERANCE) * total_weights
    )
    typicality = segment_sums(weights * np.log(doc_freqs), offsets) / total_weights

    is_shared &= np.repeat(is_candidate, np.diff(offsets))
    shingles = shingles[is_shared]
    weights = weights[is_shared]
    offsets = lengths_to_offsets(segment_sums(is_shared, offsets)[is_candidate])
    doc_ids = profiles["doc_id"].to_numpy()[is_candidate]
    bands = np.empty((len(doc_ids), config.bands), np.uint64)
    for row, (placeholder, private_weight) in enumerate(
        zip(_placeholder_features(doc_ids), private_weights[is_candidate])
    ):
        span = slice(offsets[row], offsets[row + 1])
        samples = sampler.sample(
            np.append(shingles[span], placeholder),
            np.append(weights[span], max(private_weight, SIMILARITY_TOLERANCE)),
        )
        bands[row] = samples.reshape(config.bands, -1).sum(axis=1)
    yield {
        "doc_id": doc_ids,
        "shingles": to_list_array(shingles, offsets),
        "weights": to_list_array(weights, offsets),
        "total": total_weights[is_candidate],
        "typicality": typicality[is_candidate],
        "bands": to_list_array(
            bands.view(np.int64).ravel(), np.arange(len(doc_ids) + 1) * config.bands
        ),
    }


def _placeholder_features(doc_ids: np.ndarray) -> np.ndarray:
    """Return one placeholder feature per text to represent all its private (unshared) shingles.

    With their total weight, the placeholder is sampled as often as they would be combined, and it
    likewise never matches another text. The collision probability is therefore unchanged.
    """
    return mix64(doc_ids).view(np.int64)


def _find_similarity_edges(
    vectors: DataFrame, config: NearDuplicateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return `src`-`dst` edges connecting all near duplicates in a bucket, possibly transitively."""
    bucket_entries = vectors.selectExpr(
        "doc_id", "typicality", "size(weights) AS load", "explode(bands) AS bucket"
    )
    bucket_aggs = aliased_columns(
        n_texts="count(*)",
        roster="bit_xor(xxhash64(doc_id))",
        blocks=f"ceil(sum(load) / {config.block_shingles})",
        pivot="max(struct(typicality, doc_id)).doc_id",
    )
    # Deduplicate buckets that contain exactly the same texts.
    buckets, oversized_count = scratch.store_and_count(
        bucket_entries.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter("n_texts > 1")
        .groupBy("n_texts", "roster", "blocks", "pivot")
        .agg(*aliased_columns(bucket="min(bucket)")),
        where="blocks > 1",
    )
    members = lookup(
        bucket_entries,
        buckets.select("bucket", "blocks", "pivot"),
        ["bucket"],
        "doc_id",
    )
    members = scratch.store(
        members.drop("typicality").selectExpr("*", "doc_id AS label")
    )
    if not oversized_count:
        return _compare_tiles(_build_all_pairs_tiles(members, config), vectors, config)

    pivot_edges = scratch.store(
        _compare_tiles(_build_pivot_tiles(members), vectors, config)
    )
    labels = pivot_edges.selectExpr(
        "explode(array(src, dst)) AS doc_id", "typicality", "src"
    )
    labels = labels.groupBy("doc_id").agg(
        *aliased_columns(matched="max(struct(typicality, src)).src")
    )
    members = scratch.store(
        members.join(labels, "doc_id", "left").selectExpr(
            "bucket", "doc_id", "load", "coalesce(matched, label) AS label"
        )
    )
    return pivot_edges.union(
        _compare_tiles(_build_all_pairs_tiles(members, config), vectors, config)
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair the pivot of each oversized bucket with every block of its texts."""
    blocks_expr = "IF(doc_id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    return members.filter("blocks > 1").selectExpr(
        *("bucket", "doc_id", "label", "doc_id = pivot AS is_probe"),
        "0L AS first_block",
        f"explode({blocks_expr}) AS second_block",
    )


def _build_all_pairs_tiles(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Build tiles for all pairs of blocks in a bucket, except pairs within its dominant label.

    Texts with the same label are already known to be connected. The dominant label fills the
    "major" blocks, and all other labels fill the "open" blocks, which are numbered first.
    """
    bucket_layouts = (
        members.groupBy("bucket", "label")
        .agg(*aliased_columns(load="sum(load)"))
        .groupBy("bucket")
        .agg(
            *aliased_columns(major="max(struct(load, label))", bucket_load="sum(load)")
        )
        .filter("bucket_load > major.load")
        .selectExpr(
            "bucket",
            "major.label AS major_label",
            f"ceil((bucket_load - major.load) / {config.block_shingles}) AS open_blocks",
            f"ceil(major.load / {config.block_shingles}) AS major_blocks",
        )
    )
    # The tiles of the first major block also cover the comparisons within each open block.
    second_block_expr = "IF(other = open_blocks, block, greatest(block, other))"
    open_tiles_expr = f"""transform(
        array_remove(sequence(0L, open_blocks + major_blocks - 1), block),
        other -> struct(least(block, other) AS first_block, {second_block_expr} AS second_block)
    )"""
    major_tiles_expr = """transform(sequence(0L, open_blocks - 1), other -> struct(
        other AS first_block, IF(block = open_blocks, other, block) AS second_block
    ))"""
    block_expr = """IF(label = major_label,
        open_blocks + pmod(xxhash64(doc_id), major_blocks), pmod(xxhash64(doc_id), open_blocks)
    )"""
    return (
        lookup(members, bucket_layouts, ["bucket"], spread_by="doc_id")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*",
            f"inline(IF(block < open_blocks, {open_tiles_expr}, {major_tiles_expr}))",
        )
        .selectExpr(*_TILE_KEYS, "doc_id", "label", "block = first_block AS is_probe")
    )


def _compare_tiles(
    tile_assignments: DataFrame, vectors: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    tile_vectors = tile_assignments.join(vectors.drop("bands"), "doc_id")
    return map_groups(
        tile_vectors.repartition(
            get_shuffle_partitions(tile_assignments.sparkSession), *_TILE_KEYS
        ),
        _TILE_KEYS,
        lambda tile: _find_tile_edges(tile, config.threshold - SIMILARITY_TOLERANCE),
        "src long, dst long, typicality double",
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> Columns:
    """Compare each probe with all later texts and emit one edge per other label that it matches."""
    tile = tile.sort_by([("is_probe", "descending"), ("doc_id", "ascending")])
    (shingles, offsets), (weights, _) = from_list_array(
        tile["shingles"]
    ), from_list_array(tile["weights"])
    unique_shingles, shingle_indices = np.unique(shingles, return_inverse=True)
    totals = tile["total"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    probe_weights = np.zeros(len(unique_shingles), np.float32)
    src_rows, dst_rows = [], []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        next_row = probe + 1
        has_other_label = labels[next_row:] != labels[probe]
        if not has_other_label.any():
            break
        probe_span = slice(offsets[probe], offsets[next_row])
        tail_span = slice(offsets[next_row], None)
        probe_weights[shingle_indices[probe_span]] = weights[probe_span]
        min_weights = np.minimum(
            probe_weights[shingle_indices[tail_span]], weights[tail_span]
        )
        probe_weights[shingle_indices[probe_span]] = 0
        intersection = segment_sums(min_weights, offsets[next_row:] - offsets[next_row])
        is_similar = intersection >= threshold * (
            totals[probe] + totals[next_row:] - intersection
        )
        matched_rows = next_row + np.flatnonzero(has_other_label & is_similar)
        merged_labels, first_indices = np.unique(
            labels[matched_rows], return_index=True
        )
        labels[np.isin(labels, merged_labels)] = labels[probe]
        src_rows += [probe] * len(first_indices)
        dst_rows += matched_rows[first_indices].tolist()
    doc_ids = tile["doc_id"].to_numpy()
    typicality = tile["typicality"].to_numpy()
    return {
        "src": doc_ids[src_rows],
        "dst": doc_ids[dst_rows],
        "typicality": typicality[src_rows],
    }
