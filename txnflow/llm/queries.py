"""Queries that apply the LLM operators to full tables in a data directory, one row per input row."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnflow.functions.expressions import aliased_columns
from txnflow.llm import bpe
from txnflow.llm.arrays import from_list_array
from txnflow.llm.batches import Columns, map_texts
from txnflow.llm.corpus import read_documents, read_table, resolve_tokenizer_path
from txnflow.llm.fertility import COUNT_COLUMNS
from txnflow.llm.language import identify_languages, train_language_model
from txnflow.llm.line_templates import drop_recurring_lines
from txnflow.llm.mixing import assign_schedules_round_robin, plan_mix
from txnflow.llm.near_duplicates import cluster_near_duplicates
from txnflow.llm.quality import assess_quality
from txnflow.llm.url_filter import ALLOW, BLOCK, filter_urls, parse_rules

WORD_TOKENIZER = "word_bpe_49k.json"

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 <=> 1"

# Weights at the start, middle and end of training, averaging 5, 2 and 1. The highest-weighted
# sources dominate early, and the lowest-weighted ones ramp up towards the end.
CURRICULUM = ((7, 5, 3), (1.5, 2.5, 1.5), (0.25, 0.75, 2.25))

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and spans, training on the documents not `held_out`."""
    docs = read_documents(spark, sf_dir)
    model = train_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    docs = read_documents(spark, sf_dir)
    return (
        plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(*aliased_columns(first_use="coalesce(get(positions, 0), 2)"), "doc_id")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = bpe.BpeCodec(spark, word_tokenizer())

    # Hash in the same UDF that encodes, to avoid serializing the token ids twice.
    def compute_digests(batch: pa.RecordBatch) -> Columns:
        encoded = codec.encode(batch["text"])
        ids, offsets = from_list_array(encoded)
        ids_by_doc = np.split(ids.astype("<u4"), offsets[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids_sha256": [sha256(token_ids).hexdigest() for token_ids in ids_by_doc],
            "decoded_sha256": [
                sha256(text.encode()).hexdigest() for text in codec.decode(encoded)
            ],
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(
        read_documents(spark, sf_dir).select("doc_id", "text"), compute_digests, schema
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility and quality filter result."""
    quality_df = assess_quality(read_documents(spark, sf_dir))
    leading_columns = ["doc_id", *COUNT_COLUMNS, "base_failed", "kept"]
    return quality_df.select(
        *leading_columns, *quality_df.drop(*leading_columns, "text_hash").columns
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, by a rule or as an alias of a blocked URL."""
    verdicts_df = filter_urls(
        read_table(spark, sf_dir, "pages"), parse_rules(spark, URL_RULES)
    )
    return verdicts_df.drop("url")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, sf_dir))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from each document and report which were removed."""
    return drop_recurring_lines(read_documents(spark, sf_dir).select("doc_id", "text"))


def word_tokenizer() -> bpe.BpeModel:
    """Load the lowercasing BPE model with end-of-word markers."""
    return bpe.BpeModel.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
