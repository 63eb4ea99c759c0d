"""Incremental ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnflow.operators.conform import conform_rows
from txnflow.operators.landing import (
    IS_ACCEPTED,
    accepted_records,
    file_verdicts,
    refused_files,
    stamp_files,
)
from txnflow.sources.csv_folder import CsvFiles, open_folder
from txnflow.sources.csv_ranges import ListedFile
from txnflow.sources.literal import create_literal_df
from txnflow.sources.parquet import AtomicTable
from txnflow.sources.scratch import ScratchDir
from txnflow.streaming.runner import run_foreach_batch, create_trigger_stream

_FILE_LISTING_SCHEMA = StructType().add("file_path", "string").add("size", "long")


def ingest_new_files(
    landing_dir: str,
    target: AtomicTable,
    rejected_files_table: AtomicTable,
    checkpoint: str,
    manifest_df: DataFrame | None = None,
) -> None:
    """Append the records of each new, accepted CSV file exactly once, and record rejected files.

    Files must appear atomically, so write them with a different extension and then rename them.
    Records get ingestion metadata but no id. `manifest_df` optionally maps each `file_path` to its
    `batch_id` and `arrived_at`.

    Spark's file source would skip empty files and certain file names. Instead, each micro-batch
    lists the directory itself and logs its new files under the checkpoint before processing them,
    so a replayed batch reads the same files.
    """
    spark = target.spark
    file_log = AtomicTable(spark, f"{checkpoint}/files", _FILE_LISTING_SCHEMA)

    def ingest_batch(_: DataFrame, batch_label: str) -> None:
        listed_files = [
            file._asdict() for file in open_folder(spark, landing_dir).list_files()
        ]
        new_files_df = create_literal_df(
            spark, _FILE_LISTING_SCHEMA, listed_files
        ).join(file_log.read_or_empty(), "file_path", "anti")
        file_log.append_once(new_files_df, batch_label)
        batch_files = [
            ListedFile(*file) for file in file_log.read_labelled(batch_label).collect()
        ]
        if not batch_files:
            return
        with ScratchDir(spark) as scratch:
            csv_files = CsvFiles(spark, landing_dir, scratch, listing=batch_files)
            conformed_df = scratch.store(conform_rows(csv_files.records()))
            file_status_df = stamp_files(
                file_verdicts(csv_files.files(), conformed_df), manifest_df
            )
            files_df, rejected_count = scratch.store_and_count(
                file_status_df, where=f"NOT {IS_ACCEPTED}"
            )
            target.append_once(accepted_records(conformed_df, files_df), batch_label)
            if rejected_count:
                rejected_files_table.append_once(refused_files(files_df), batch_label)

    run_foreach_batch(create_trigger_stream(spark), ingest_batch, checkpoint)
