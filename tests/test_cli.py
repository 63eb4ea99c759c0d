"""End-to-end CLI tests, from CSV ingestion to publishing and job history."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from tests.support.rows import (
    HEADER,
    staged_at_steps,
    get_parquet_mtimes,
    make_csv_line,
    values,
    write_file,
)
from txnflow.cli import main
from txnflow.cli.streams import STREAMS
from txnflow.warehouse import Warehouse


@pytest.fixture
def txnflow(spark, capsys):
    """Return a function that runs a command, checks its exit status and parses its JSON output."""

    def run(*args, exit_status=0):
        assert main(list(map(str, args)), spark) == exit_status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


@pytest.mark.parametrize("in_database", [False, True])
def test_ingest_append_publish_and_status_lookup(
    spark, txnflow, tmp_path, database, in_database
):
    csv_path = tmp_path / "payments.csv"
    options_path = tmp_path / "options"
    write_file(
        csv_path, HEADER, *(make_csv_line(step=step) for step in (1, 2, 2, 3, -1))
    )
    jdbc_args = [f"--jdbc-url={database.url}"] if in_database else []
    write_file(options_path, f"--warehouse={tmp_path / 'warehouse'}", *jdbc_args)
    options_arg = f"@{options_path}"

    totals, batch = txnflow("ingest", options_arg, csv_path, "--limit", 2)
    assert (totals, batch["row_count"]) == ({"rows_loaded": 2, "total_rows": 2}, 2)
    (incremental_job,) = txnflow("run", options_arg, "incremental")
    txnflow("ingest", options_arg, csv_path, "--append", "--offset", 2)
    (full_job,) = txnflow("run", options_arg, "full", "--write-mode=refill")

    assert (full_job["status"], full_job["rows_read"], full_job["rows_written"]) == (
        "success",
        5,
        4,
    )
    assert [table["row_count"] for table in txnflow("counts", options_arg)] == [5, 4, 2]
    assert txnflow("status", options_arg, incremental_job["id"]) == [incremental_job]
    assert [job["id"] for job in txnflow("history", options_arg)] == [
        full_job["id"],
        incremental_job["id"],
    ]
    assert txnflow("backfill", options_arg) == [{"rows_written": 2}]
    assert txnflow("quarantine", options_arg)[0]["rows_written"] == 1
    if in_database:
        history_df = Warehouse(spark, str(tmp_path), database).published_history.read()
        assert values(history_df, "job_type", "status", "rows_read") == [
            ("full", "success", 5),
            ("incremental", "success", 2),
        ]


def test_queries_read_from_warehouse(spark, txnflow, tmp_path):
    Warehouse(spark, str(tmp_path)).staged.append(staged_at_steps(spark, 1, -1))
    txnflow("run", f"--warehouse={tmp_path}", "full")
    (rule_counts,) = txnflow("query", "validation_rule_counts", tmp_path)
    (daily_stats,) = txnflow("query", "job_daily_stats", tmp_path)
    assert (rule_counts["rows_read"], rule_counts["rows_valid"]) == (
        daily_stats["rows_read"],
        daily_stats["rows_written"],
    )
    assert rule_counts["bad_step"] == 1


def test_failures_exit_with_status_1(txnflow, tmp_path):
    warehouse_arg = f"--warehouse={tmp_path}"
    (job,) = txnflow("run", warehouse_arg, "full", exit_status=1)
    assert job["status"] == "failed" and job["error_text"]
    txnflow("close-stale", warehouse_arg)
    txnflow("status", warehouse_arg, "x" * 36, exit_status=1)
    txnflow("history", warehouse_arg, "--limit", 101, exit_status=1)
    txnflow("ingest", warehouse_arg, tmp_path / "nowhere", exit_status=1)
    txnflow("reset-mark", warehouse_arg, "yesterday", exit_status=1)


def test_watermark_reset_persists_after_compaction(txnflow, tmp_path):
    txnflow("reset-mark", f"--warehouse={tmp_path}", "--mark-column", "id", 7)
    txnflow("compact", f"--warehouse={tmp_path}")
    (watermark,) = txnflow("marks", f"--warehouse={tmp_path}")
    assert (watermark["name"], watermark["expression"], watermark["value"]) == (
        "id_mark",
        "id",
        "7",
    )


def test_publishes_landing_folder_and_prints_rejected_files(txnflow, tmp_path):
    warehouse_arg = f"--warehouse={tmp_path / 'warehouse'}"
    landing_dir = tmp_path / "landing"
    write_file(
        landing_dir / "good.csv", HEADER, make_csv_line(), make_csv_line(amount=0)
    )
    write_file(landing_dir / "bad.csv", HEADER, make_csv_line(amount="inf"))
    loaded, rejected, _batch, published = txnflow(
        "publish-folder", warehouse_arg, landing_dir
    )
    assert (loaded["total_rows"], published["rows_written"]) == (2, 1)
    assert rejected["file_path"] == "bad.csv"
    assert (
        txnflow("ingest-folder", warehouse_arg, landing_dir, "--append")[0][
            "total_rows"
        ]
        == 4
    )


@pytest.mark.parametrize("name", STREAMS)
def test_each_stream_writes_to_warehouse(spark, txnflow, odd_dir, tmp_path, name):
    input_dir = tmp_path / "inbox"
    warehouse_dir = tmp_path / "warehouse"
    input_dir.mkdir()
    if name == "csv":
        write_file(input_dir / "payments.csv", HEADER, make_csv_line())
    else:
        table = "job_events" if name == "job-status" else "staged_transactions"
        shutil.copy(f"{odd_dir}/{table}.parquet", input_dir)
    txnflow("stream", f"--warehouse={warehouse_dir}", name, input_dir)
    output_files = [
        file
        for file in get_parquet_mtimes(warehouse_dir)
        if "checkpoints" not in file.parts
    ]
    assert sum(pq.read_metadata(file).num_rows for file in output_files) > 0


def test_query_prints_or_writes_results(spark, txnflow, odd_dir, tmp_path):
    assert len(txnflow("query", "fraud_flag_agreement", odd_dir)) == 5
    txnflow("query", "hourly_profile", odd_dir, "--output", tmp_path / "profile")
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 24


def test_truncated_preview_prints_notice(spark, odd_dir, capsys):
    assert main(["query", "hourly_profile", odd_dir], spark) == 0
    captured = capsys.readouterr()
    assert len(captured.out.splitlines()) == 20 and "first 20 rows" in captured.err
