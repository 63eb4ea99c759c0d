"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import inspect
import json
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from txnflow.cli.streams import STREAMS
from txnflow.errors import TxnflowError
from txnflow.functions.cursors import (
    INTEGER_WATERMARK,
    get_watermark_type,
    parse_cursor,
)
from txnflow.operators.ledger import recent_runs
from txnflow.operators.marks import get_mark_state
from txnflow.plans import incremental, snapshot
from txnflow.plans import ingest as ingestion
from txnflow.plans.staging import LoadReport
from txnflow.plans.tracking import JobTracker, publishing_jobs
from txnflow.reports.increments import count_tables
from txnflow.schemas import STAGED_SCHEMA
from txnflow.sources.database import Database
from txnflow.warehouse import Warehouse

PASSWORD_ENV_VAR = "TXNFLOW_DB_PASSWORD"
QUERY_PACKAGES = ("operators", "plans", "reports", "graph", "models")
MAX_DISPLAY_ROWS = 20


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stage a slice of CSV records as one batch."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing(warehouse.staged_name):
        ingest_args = (args.offset, args.limit, args.append)
        _print_load_report(
            ingestion.ingest_batch(args.path, warehouse.staged, *ingest_args)
        )


def ingest_folder(spark: SparkSession, args: Namespace) -> None:
    """Stage every acceptable CSV file of a folder, each as a batch."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing(warehouse.staged_name):
        _print_load_report(
            ingestion.ingest_folder(args.folder, warehouse.staged, args.append)
        )


def publish_folder(spark: SparkSession, args: Namespace) -> None:
    """Replace the staged table from a folder, then rebuild the snapshot."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing(warehouse.staged_name), warehouse.writing(
        warehouse.snapshot_name
    ):
        report = snapshot.publish_folder(
            args.folder, warehouse.staged, warehouse.snapshot
        )
    _print_load_report(report.staged)
    _print_json(asdict(report.snapshot))


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a full snapshot or an incremental load, and record it in the history."""
    if args.lookback and _get_watermark_type(args) != INTEGER_WATERMARK:
        raise ValueError("--lookback needs an integer mark column")
    warehouse = _build_warehouse(spark, args)
    jobs = publishing_jobs(
        warehouse.staged,
        warehouse.snapshot,
        warehouse.incremental,
        warehouse.marks,
        _mark_name(args),
        args.mark_column,
        args.lookback,
        args.write_mode,
    )
    tracker = JobTracker(warehouse.job_events, jobs, warehouse.published_history)
    target_name = (
        warehouse.snapshot_name
        if args.job_type == "full"
        else warehouse.incremental_name
    )
    with warehouse.writing(target_name):
        job = tracker.status(tracker.submit(args.job_type))
    _print_json(job.asDict())
    if job.status == "failed":
        raise TxnflowError(f"job {job.id} failed")


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the record of one job."""
    job = _build_job_tracker(spark, args).status(args.job_id)
    if job is None:
        raise TxnflowError(f"there is no job {args.job_id}")
    _print_json(job.asDict())


def history(spark: SparkSession, args: Namespace) -> None:
    """List the most recent jobs."""
    _print_rows(recent_runs(_build_job_tracker(spark, args).history(), args.limit))


def close_stale(spark: SparkSession, args: Namespace) -> None:
    """Mark as failed the jobs that have shown as running for too long."""
    warehouse = _build_warehouse(spark, args)
    # An active job holds one of these leases, so acquiring both avoids marking it as failed.
    with warehouse.writing(warehouse.snapshot_name), warehouse.writing(
        warehouse.incremental_name
    ):
        _build_job_tracker(spark, args).close_abandoned(timedelta(hours=args.hours))


def counts(spark: SparkSession, args: Namespace) -> None:
    """Count the rows of the staged, snapshot and incremental tables."""
    warehouse = _build_warehouse(spark, args)
    table_names = ("staged", "snapshot", "incremental")
    _print_rows(
        count_tables(
            {name: getattr(warehouse, name).read_or_empty() for name in table_names}
        )
    )


def marks(spark: SparkSession, args: Namespace) -> None:
    """Show the current value of every high-water mark."""
    _print_rows(get_mark_state(_build_warehouse(spark, args).marks.log.read_or_empty()))


def reset_mark(spark: SparkSession, args: Namespace) -> None:
    """Set a high-water mark to another value."""
    value = parse_cursor(args.value, _get_watermark_type(args))
    if value is None and args.value is not None:
        raise ValueError(
            f"{args.value!r} is not a value of a mark on {args.mark_column}"
        )
    warehouse = _build_warehouse(spark, args)
    watermark_name = _mark_name(args)
    with warehouse.writing(warehouse.incremental_name):
        incremental.reset_mark(
            warehouse.staged, warehouse.marks, watermark_name, args.mark_column, value
        )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Add to the incremental table the valid rows that its mark has skipped."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing(warehouse.incremental_name):
        _print_json(
            {
                "rows_written": incremental.backfill(
                    warehouse.staged, warehouse.incremental
                ).count()
            }
        )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of invalid rows and their reasons."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing(warehouse.quarantine_name):
        _print_json(asdict(snapshot.quarantine(warehouse.staged, warehouse.quarantine)))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that the job events and the mark log collect."""
    warehouse = _build_warehouse(spark, args)
    # Acquire both leases: every command that appends to either log holds one of them.
    with warehouse.writing(warehouse.snapshot_name), warehouse.writing(
        warehouse.incremental_name
    ):
        for log_table in (warehouse.job_events, warehouse.mark_log):
            if log_table.exists():
                log_table.compact()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Let a stream process the files that have arrived since it last ran."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.writing(f"stream-{args.name}"):
        STREAMS[args.name](
            warehouse, args.inbox, warehouse.path(f"checkpoints/{args.name}")
        )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or a trial of a job on a data folder. Shows the first rows without --output."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
        return
    preview_rows = result_df.take(MAX_DISPLAY_ROWS + 1)
    for row in preview_rows[:MAX_DISPLAY_ROWS]:
        _print_json(row.asDict())
    if len(preview_rows) > MAX_DISPLAY_ROWS:
        print(
            f"These are the first {MAX_DISPLAY_ROWS} rows; --output writes them all.",
            file=sys.stderr,
        )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"txnflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    database = None
    if args.jdbc_url:
        credentials = {
            "user": args.jdbc_user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        database = Database(
            args.jdbc_url, {key: value for key, value in credentials.items() if value}
        )
    table_names = (args.staged, args.snapshot, args.incremental, args.quarantine)
    return Warehouse(spark, args.warehouse, database, *table_names)


def _build_job_tracker(spark: SparkSession, args: Namespace) -> JobTracker:
    warehouse = _build_warehouse(spark, args)
    return JobTracker(warehouse.job_events, {}, warehouse.published_history)


def _mark_name(args: Namespace) -> str:
    return args.mark_name or incremental.mark_name(args.mark_column)


def _get_watermark_type(args: Namespace) -> str:
    return get_watermark_type(STAGED_SCHEMA[args.mark_column].dataType)


def _print_load_report(report: LoadReport) -> None:
    _print_json({"rows_loaded": report.rows_loaded, "total_rows": report.total_rows})
    if report.refused is not None:
        _print_rows(report.refused)
    _print_rows(
        report.batches.orderBy(["row_count", "batch_id"], ascending=[False, True])
    )


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(row.asDict())


def _print_json(record: Mapping) -> None:
    print(json.dumps(record, default=str))
