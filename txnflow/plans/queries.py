"""Dry runs of the batch jobs against a data folder.

The data folder is never modified. Each job writes to new tables in the shared scratch directory,
and that output is read back as the result.
"""

from pyspark.sql import DataFrame, SparkSession

from txnflow.data_folder import open_table, read_history, read_staged, read_table
from txnflow.schemas import (
    DEDUPLICATED_SCHEMA,
    ENRICHED_SCHEMA,
    JOB_HISTORY_SCHEMA,
    MARK_LOG_SCHEMA,
    REJECTED_SCHEMA,
)
from txnflow.sources.mark_store import MarkStore
from txnflow.sources.parquet import KeyedTable, ParquetTable, StagedTable
from txnflow.sources.scratch import ScratchDir
from txnflow.sources.table import Table


def _open_staged_table(spark: SparkSession, data_dir: str) -> Table:
    return open_table(spark, data_dir, "staged_transactions")


def _copy_job_history(spark: SparkSession, data_dir: str) -> KeyedTable:
    history_copy = KeyedTable(
        spark, ScratchDir(spark).path("job_history"), JOB_HISTORY_SCHEMA, key=["id"]
    )
    history_copy.replace(read_history(spark, data_dir))
    return history_copy
