"""Pipeline that turns raw documents into token ids in training order.

Each stage takes the Spark session, the previous stage's output and the data directory.
Every stage but the last returns exactly the columns of the `documents` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import bpe
from txnflow.llm.corpus import WORD_PATTERN, read_documents
from txnflow.llm.line_templates import drop_recurring_lines
from txnflow.llm.mixing import assign_schedules_round_robin, mix_sources
from txnflow.llm.near_duplicates import drop_near_duplicates
from txnflow.llm.quality import filter_by_quality
from txnflow.llm.queries import CURRICULUM, word_tokenizer
from txnflow.sources.scratch import ScratchDir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or outside the token fertility range."""
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, dropping documents this leaves without words.

    `n_chars` is recomputed, and is null when the text is null.
    """
    return (
        drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter((F.size("dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*DOCUMENT_COLUMNS)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 3 times according to the mix."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, assign_schedules_round_robin(docs, CURRICULUM)).select(
        *DOCUMENT_COLUMNS
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `ids`, `decoded` text and `n_tokens`. Null text yields no tokens.

    Spark does not read files in filename order. To preserve the training order, `shard` and
    `shard_offset` identify each row's input file and split, and `row_in_shard` increases
    monotonically within the split. Sort by these three columns to restore the order.
    """
    shard = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    docs_with_position = docs.select(
        *DOCUMENT_COLUMNS,
        shard.alias("shard"),
        F.input_file_block_start().alias("shard_offset"),
        F.monotonically_increasing_id().alias("row_in_shard"),
    )
    passthrough_columns = docs_with_position.drop("text", "n_chars").columns
    encoded = bpe.encode(
        docs_with_position, word_tokenizer(), passthrough_columns, round_trip=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the encoded training mix.

    Each stage's output is materialized as Parquet in the shared scratch directory, and deleted
    once the next stage has consumed it.
    """
    docs = read_documents(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchDir(spark)
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
