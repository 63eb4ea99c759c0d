"""Streaming jobs available from the CLI, and the warehouse tables they write to."""

from pyspark.sql import DataFrame

from txnflow import schemas
from txnflow.sources.parquet import ParquetTable
from txnflow.streaming.alerts import alert_on_cash_outs
from txnflow.streaming.landing import ingest_new_files
from txnflow.streaming.live_tables import (
    keep_account_balances,
    upsert_job_status,
    keep_step_totals,
)
from txnflow.streaming.publish import deduplicate_stream, incremental_stream
from txnflow.streaming.runner import read_parquet_stream
from txnflow.warehouse import Warehouse


def _run_csv_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = tables.table("landed_transactions", schemas.BATCH_SCHEMA)
    ingest_new_files(
        inbox,
        target,
        tables.table("refused_files", schemas.REJECTED_FILES_SCHEMA),
        checkpoint,
    )


def _run_enrich_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = ParquetTable(
        tables.spark, tables.path("streamed_transactions"), schemas.ENRICHED_SCHEMA
    )
    incremental_stream(_read_staged_stream(tables, inbox), target, checkpoint)


def _run_deduplicate_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = tables.table("distinct_transactions", schemas.BUSINESS_SCHEMA)
    deduplicate_stream(_read_staged_stream(tables, inbox), target, checkpoint)


def _run_step_totals_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = tables.keyed_table(
        "step_totals", schemas.STEP_TOTALS_SCHEMA, ["step", "type"]
    )
    keep_step_totals(_read_staged_stream(tables, inbox), target, checkpoint)


def _run_balances_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = tables.keyed_table(
        "account_balances", schemas.ACCOUNT_BALANCES_SCHEMA, ["account"]
    )
    keep_account_balances(_read_staged_stream(tables, inbox), target, checkpoint)


def _run_alerts_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = tables.table("cash_out_alerts", schemas.CASH_OUT_ALERTS_SCHEMA)
    alert_on_cash_outs(_read_staged_stream(tables, inbox), target, checkpoint)


def _run_job_status_stream(tables: Warehouse, inbox: str, checkpoint: str) -> None:
    target = tables.keyed_table("job_history", schemas.JOB_HISTORY_SCHEMA, ["id"])
    upsert_job_status(
        read_parquet_stream(tables.spark, inbox, schemas.JOB_EVENTS_SCHEMA),
        target,
        checkpoint,
    )


def _read_staged_stream(tables: Warehouse, inbox: str) -> DataFrame:
    return read_parquet_stream(tables.spark, inbox, schemas.STAGED_SCHEMA)


STREAMS = {
    "csv": _run_csv_stream,
    "enrich": _run_enrich_stream,
    "deduplicate": _run_deduplicate_stream,
    "step-totals": _run_step_totals_stream,
    "balances": _run_balances_stream,
    "alerts": _run_alerts_stream,
    "job-status": _run_job_status_stream,
}
