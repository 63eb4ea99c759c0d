"""Helpers for reading corpus tables and joining per-document results back to their rows."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.errors import TxnflowError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Join key that identifies a document even if its id is null or reused for a different text.
# Duplicate rows share the same key.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"

# Broadcast up to this many keys to avoid shuffling the document texts.
MAX_BROADCAST_KEYS = 500_000

# Enables shuffle file cleanup for steps that shuffle the whole corpus and persist what they need.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return read_table(spark, data_dir, "documents")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise TxnflowError(f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(tokenizer_dir, name)


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, key: str = DOCUMENT_KEY
) -> DataFrame:
    """Return the rows of `df` whose key is not in `keys_df`, preserving all columns.

    `keys_df` must have a `key` column and should be materialised, as it is counted before the join.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return unwrap_rows(wrap_rows(df, key).join(keys_df, "key", "left_anti"))


def wrap_rows(df: DataFrame, key: str = DOCUMENT_KEY) -> DataFrame:
    """Nest all columns in a `row` struct alongside `key` to avoid name collisions in joins."""
    return df.selectExpr("struct(*) AS row", f"{key} AS key")


def unwrap_rows(df: DataFrame, **replacements: str) -> DataFrame:
    """Flatten the `row` struct. Replacements overwrite fields of the same name or are appended."""
    row = df["row"]
    for name, column in replacements.items():
        row = row.withField(name, df[column])
    return df.select(row.alias("row")).select("row.*")
