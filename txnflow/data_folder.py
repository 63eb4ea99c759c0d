"""Read query input tables from a warehouse or a directory of `<table>.parquet` datasets."""

from pyspark.sql import DataFrame, SparkSession

from txnflow import schemas
from txnflow.operators.ledger import run_ledger
from txnflow.sources.parquet import ParquetTable
from txnflow.sources.table import Table
from txnflow.warehouse import Warehouse

TABLE_SCHEMAS = {
    "staged_transactions": schemas.STAGED_SCHEMA,
    "raw_transactions": schemas.RAW_SCHEMA,
    "csv_files": schemas.CSV_FILES_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "load_requests": schemas.LOAD_REQUESTS_SCHEMA,
    "mark_log": schemas.MARK_LOG_SCHEMA,
    "job_history": schemas.JOB_HISTORY_SCHEMA,
    "job_events": schemas.JOB_EVENTS_SCHEMA,
    "status_requests": schemas.STATUS_REQUESTS_SCHEMA,
}


def open_table(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    """Open `<table_name>.parquet` in `data_dir`, falling back to the warehouse table."""
    parquet_table = _open_parquet_table(spark, data_dir, table_name)
    return (
        parquet_table
        if parquet_table.exists()
        else Warehouse(spark, data_dir).table(table_name, parquet_table.schema)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return open_table(spark, data_dir, table_name).read()


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged transactions, including invalid ones."""
    return read_table(spark, data_dir, "staged_transactions")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job history, deriving it from job events if only those exist, as in a warehouse."""
    history_table = _open_parquet_table(spark, data_dir, "job_history")
    if history_table.exists():
        return history_table.read()
    return run_ledger(read_table(spark, data_dir, "job_events"))


def _open_parquet_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> ParquetTable:
    return ParquetTable(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )
