"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.rows import (
    HEADER,
    Stopped,
    staged_at_steps,
    with_read_counter,
    get_physical_plan,
    make_csv_line,
    staged,
    values,
    write_file,
)
from txnflow import schemas
from txnflow.data_folder import read_staged, read_table
from txnflow.functions.transactions import STEPS_PER_DAY
from txnflow.operators.validate import valid_transactions
from txnflow.session import default_settings
from txnflow.sources.parquet import AtomicTable, KeyedTable, ParquetTable
from txnflow.sources.scratch import ScratchDir
from txnflow.streaming.alerts import alert_on_cash_outs
from txnflow.streaming.landing import ingest_new_files
from txnflow.streaming.live_tables import keep_account_balances, keep_step_totals
from txnflow.streaming.pruning import (
    MAX_OBSERVED_DAY,
    MAX_LISTED_DAYS,
    prefilter_by_batch_keys,
)
from txnflow.streaming.publish import deduplicate_stream, incremental_stream
from txnflow.streaming.runner import (
    STATE_STORE_SETTINGS,
    run_foreach_batch,
    read_parquet_stream,
)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return read_staged(spark, odd_dir)


@pytest.fixture(scope="module")
def valid(rows):
    return valid_transactions(rows).collect()


@pytest.fixture
def run_through_a_stop(monkeypatch):
    """Fail a job after its table write but before its checkpoint commit, then restart it."""

    def run(job, table):
        method_name = "upsert" if isinstance(table, KeyedTable) else "append_once"
        original_write = getattr(table, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(table, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job()
        job()

    return run


@pytest.fixture
def feed(spark, tmp_path, run_through_a_stop):
    """Stream rows into a table in three out-of-order batches, failing and restarting the second."""

    def run(rows, stream_job, table):
        input_dir = str(tmp_path / "inbox")
        checkpoint = str(tmp_path / "checkpoint")

        def job():
            stream_job(
                read_parquet_stream(spark, input_dir, rows.schema), table, checkpoint
            )

        for batch_index, batch_df in enumerate(rows.randomSplit([1.0] * 3, seed=1)):
            batch_df.write.parquet(input_dir, mode="append")
            if batch_index == 1:
                run_through_a_stop(job, table)
            else:
                job()
        return sorted(table.read().collect())

    return run


@pytest.fixture
def distinct_target(spark, tmp_path):
    return AtomicTable(spark, str(tmp_path / "target"), schemas.BUSINESS_SCHEMA)


@pytest.fixture
def deduplicate(spark, tmp_path, distinct_target):
    """Stream one file per DataFrame into `distinct_target` as one batch; return the read count."""

    def run(*dfs):
        input_dir = str(tmp_path / "inbox")
        for df in dfs:
            df.coalesce(1).write.parquet(input_dir, mode="append")
        stream_df, read_counter = with_read_counter(
            read_parquet_stream(spark, input_dir, schemas.STAGED_SCHEMA)
        )
        deduplicate_stream(stream_df, distinct_target, str(tmp_path / "checkpoint"))
        return read_counter.value

    return run


def test_incremental_stream_keeps_late_rows_and_reports_metrics_per_run(
    spark, tmp_path
):
    source = AtomicTable(spark, str(tmp_path / "staged"), schemas.STAGED_SCHEMA)
    target = ParquetTable(spark, str(tmp_path / "target"), schemas.ENRICHED_SCHEMA)

    def run():
        stream_df = read_parquet_stream(
            spark, source.live_folder, schemas.STAGED_SCHEMA, maxFilesPerTrigger="2"
        )
        metrics = incremental_stream(stream_df, target, str(tmp_path / "checkpoint"))
        return metrics.rows_read, metrics.rows_written

    source.append(staged_at_steps(spark, 50, -1, 60))
    assert run() == (3, 2)
    source.append(staged_at_steps(spark, 1, first_id=4))
    assert run() == (1, 1)
    assert run() == (0, 0)
    assert values(target.read(), "id", "transaction_day") == [(1, 2), (3, 2), (4, 0)]


def test_two_streams_can_append_to_one_table(spark, tmp_path):
    target = AtomicTable(spark, str(tmp_path / "target"), schemas.STAGED_SCHEMA)
    for step in (1, 2):
        input_dir, checkpoint = (
            str(tmp_path / f"{name} {step}") for name in ("inbox", "checkpoint")
        )
        staged_at_steps(spark, step).write.parquet(input_dir)
        stream_df = read_parquet_stream(spark, input_dir, schemas.STAGED_SCHEMA)
        run_foreach_batch(stream_df, target.append_once, checkpoint)
    assert values(target.read(), "step") == [1, 2]


def test_deduplication_writes_each_transaction_exactly_once(
    spark, tmp_path, feed, rows, valid
):
    target = AtomicTable(spark, str(tmp_path / "target"), schemas.BUSINESS_SCHEMA)
    distinct_rows = {
        tuple(row[column] for column in schemas.BUSINESS_COLUMNS) for row in valid
    }
    assert len(distinct_rows) < len(valid)
    assert feed(rows, deduplicate_stream, target) == sorted(distinct_rows)


def test_batch_is_scanned_once_for_pruning_and_once_for_writing(spark, deduplicate):
    assert deduplicate(staged_at_steps(spark, 1, 2, 3)) == 3
    assert deduplicate(staged_at_steps(spark, 3, 4, 5)) == 2 * 3


def test_batch_day_filter_is_pushed_down_to_history_scan(
    spark, deduplicate, distinct_target, monkeypatch
):
    deduplicate(staged_at_steps(spark, 1, 50))
    plans = []
    monkeypatch.setattr(
        distinct_target,
        "append_once",
        lambda df, _: plans.append(get_physical_plan(df)),
    )
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        deduplicate(staged_at_steps(spark, 50))
    assert "GreaterThanOrEqual(step,48), LessThanOrEqual(step,71)" in plans[0]


@pytest.mark.parametrize(
    "days",
    [(0, MAX_OBSERVED_DAY), (0, MAX_OBSERVED_DAY + 1), range(MAX_LISTED_DAYS + 1)],
)
def test_removes_duplicates_at_and_beyond_day_pruning_limits(
    spark, deduplicate, distinct_target, days
):
    steps = [day * STEPS_PER_DAY for day in days]
    deduplicate(staged_at_steps(spark, *steps))
    deduplicate(staged_at_steps(spark, *steps), staged_at_steps(spark, 1))
    assert values(distinct_target.read(), "step") == sorted([1, *steps])


def test_files_and_batches_without_valid_rows_add_nothing(
    spark, deduplicate, distinct_target
):
    empty_df = staged(spark)
    invalid_df = staged(spark, {"step": None}, {"nameorig": None})
    deduplicate(staged_at_steps(spark, 1))
    deduplicate(empty_df)
    deduplicate(invalid_df)
    deduplicate(empty_df, invalid_df, staged_at_steps(spark, 2, 1))
    assert values(distinct_target.read(), "step") == [1, 2]


def test_rows_with_null_flags_are_deduplicated_only_within_batch(
    spark, deduplicate, distinct_target
):
    for _ in range(2):
        deduplicate(staged(spark, {"isfraud": None}, {"isfraud": None}, {"isfraud": 0}))
    assert values(distinct_target.read(), "isfraud") == [None, None, 0]


def test_step_totals_count_every_row_once(spark, tmp_path, feed, rows, valid):
    totals_table = KeyedTable(
        spark, str(tmp_path / "totals"), schemas.STEP_TOTALS_SCHEMA, ["step", "type"]
    )
    totals_by_key = {}
    for row in valid:
        totals = totals_by_key.setdefault((row.step, row.type), Counter())
        totals.update(rows=1, amount=row.amount, flagged=int(row.isflaggedfraud == 1))
    expected = sorted((*key, *totals.values()) for key, totals in totals_by_key.items())
    assert feed(rows, keep_step_totals, totals_table) == expected
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_late_leg_is_counted_without_overwriting_latest_balance(
    spark, tmp_path, feed, rows, valid
):
    balances_table = KeyedTable(
        spark, str(tmp_path / "balances"), schemas.ACCOUNT_BALANCES_SCHEMA, ["account"]
    )
    latest_by_account, leg_counts = {}, Counter()
    for row in sorted(valid, key=lambda row: (row.step, row.id)):
        legs = (row.nameorig, row.newbalanceorig), (row.namedest, row.newbalancedest)
        for account, balance in legs:
            leg_counts[account] += 1
            latest_by_account[account] = (
                account,
                balance,
                row.step,
                row.id,
                leg_counts[account],
            )
    assert feed(rows, keep_account_balances, balances_table) == sorted(
        latest_by_account.values()
    )


def test_emits_one_alert_per_pair_regardless_of_arrival_order(
    spark, tmp_path, feed, rows, valid
):
    alerts_table = AtomicTable(
        spark, str(tmp_path / "alerts"), schemas.CASH_OUT_ALERTS_SCHEMA
    )
    expected = sorted(
        (
            transfer.id,
            cash_out.id,
            cash_out.nameorig,
            cash_out.amount,
            cash_out.step - transfer.step,
        )
        for transfer in valid
        for cash_out in valid
        if (transfer.type, cash_out.type) == ("TRANSFER", "CASH_OUT")
        and (transfer.namedest, transfer.amount) == (cash_out.nameorig, cash_out.amount)
        and 0 <= cash_out.step - transfer.step <= 24
    )
    assert len(expected) > 5
    assert feed(rows, alert_on_cash_outs, alerts_table) == expected


def test_landed_files_are_staged_atomically_and_exactly_once(
    spark, tmp_path, run_through_a_stop
):
    landing_dir = tmp_path / "landing"
    target = AtomicTable(spark, str(tmp_path / "target"), schemas.BATCH_SCHEMA)
    rejected_table = AtomicTable(
        spark, str(tmp_path / "refused"), schemas.REJECTED_FILES_SCHEMA
    )

    def job():
        ingest_new_files(
            str(landing_dir), target, rejected_table, str(tmp_path / "checkpoint")
        )

    write_file(
        landing_dir / "_day 1" / ".at 10:00.csv",
        HEADER,
        make_csv_line(step=1),
        make_csv_line(step=1),
    )
    write_file(
        landing_dir / "bad.csv",
        HEADER,
        make_csv_line(step=2),
        make_csv_line(step="inf"),
    )
    write_file(landing_dir / "empty.csv")
    write_file(landing_dir / "next.csv.tmp", HEADER.upper(), make_csv_line(step=3))
    run_through_a_stop(job, target)
    # Renaming preserves the modification time, so a newly landed file can have a very old mtime.
    os.utime(landing_dir / "next.csv.tmp", (1e9, 1e9))
    (landing_dir / "next.csv.tmp").rename(landing_dir / "next.csv")
    job()

    assert values(target.read(), "step") == [1, 1, 3]
    assert values(rejected_table.read(), "file_path", "verdict") == [
        ("bad.csv", "unfit_value"),
        ("empty.csv", "no_records"),
    ]


def test_small_batch_prefilters_history_to_exact_keys_without_shuffle(spark):
    history_df = spark.range(1_000_000)
    batch_df = spark.range(5, 15)
    with ScratchDir(spark) as scratch:
        filtered_df = prefilter_by_batch_keys(history_df, batch_df, ["id"], scratch)
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert values(filtered_df, "id") == list(range(5, 15))


def test_large_batch_prefilter_has_bounded_broadcast_and_no_false_negatives(
    spark, writes
):
    history_df = spark.range(2_000_000)
    batch_df = spark.range(1_000_000)
    with ScratchDir(spark) as scratch:
        filtered_df = prefilter_by_batch_keys(history_df, batch_df, ["id"], scratch)
        assert sum(writes) < 150_000
        assert filtered_df.columns == ["id"]
        assert filtered_df.filter("id < 1000000").count() == 1_000_000
        assert filtered_df.filter("id >= 1000000").count() < 50_000
