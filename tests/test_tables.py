"""Tests for the contract shared by all table types, and for atomic writes under failure."""

import time
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support.rows import (
    Stopped,
    at,
    staged_at_steps,
    get_parquet_mtimes,
    staged,
    stop,
    values,
)
from txnflow.data_folder import read_staged
from txnflow.errors import IncompleteWriteError, LeaseError, TxnflowError
from txnflow.schemas import STAGED_SCHEMA
from txnflow.sources import jdbc, storage
from txnflow.sources.catalog import CatalogTable
from txnflow.sources.jdbc import JdbcTable
from txnflow.sources.lease import Lease
from txnflow.sources.parquet import AtomicTable, KeyedTable, ParquetTable
from txnflow.sources.scratch import ScratchDir


@pytest.fixture
def make_table(spark, tmp_path, database):
    table_dir = str(tmp_path / "a table")
    table_name = f"t{uuid4().hex}"
    factories = {
        "parquet": lambda schema: ParquetTable(spark, table_dir, schema),
        "atomic": lambda schema: AtomicTable(spark, table_dir, schema),
        "keyed": lambda schema: KeyedTable(
            spark, table_dir, schema, ["id"], compact_after=3
        ),
        "catalog": lambda schema: CatalogTable(spark, table_name, schema),
        "database": lambda schema: JdbcTable(
            spark, database, f"app.{table_name}", schema, key="id"
        ),
    }
    return lambda kind, schema=STAGED_SCHEMA: factories[kind](schema)


def make_failing_df(spark):
    df = staged_at_steps(spark, *range(8), first_id=10)
    return df.repartition(4).withColumn(
        "step", F.expr("IF(id = 17, raise_error('lost'), 0)")
    )


@pytest.mark.parametrize("kind", ["parquet", "atomic", "catalog", "database"])
def test_table_supports_create_append_and_overwrite(spark, make_table, kind):
    table = make_table(kind)
    assert not table.exists()
    assert table.read_or_empty().isEmpty()
    table.append(staged_at_steps(spark, 5, 6))
    table.append(staged_at_steps(spark, 7, first_id=3))
    assert table.extent("step", above=5) == (2, 7)
    assert table.extent("loaded_at", above=at(-1)) == (3, at())
    table.refill(staged_at_steps(spark, 9))
    assert values(table.read(), "id", "step") == [(1, 9)]


@pytest.mark.parametrize("kind", ["parquet", "atomic", "catalog", "database"])
def test_replace_changes_schema_and_preserves_edge_case_values(
    spark, make_table, odd_dir, kind
):
    old_schema_df = spark.sql("SELECT 1L AS id, 'text' AS step")
    make_table(kind, old_schema_df.schema).replace(old_schema_df)
    table = make_table(kind)
    df = read_staged(spark, odd_dir)
    table.replace(df)
    assert table.read().dtypes == df.dtypes
    assert sorted(table.read().collect()) == sorted(df.collect())


@pytest.mark.parametrize("kind", ["atomic", "database"])
def test_failed_write_preserves_existing_rows(spark, make_table, kind):
    table = make_table(kind)
    table.replace(staged_at_steps(spark, 5))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(make_failing_df(spark))
    assert values(table.read(), "id") == [1]


def test_failure_before_commit_preserves_existing_rows(spark, make_table, monkeypatch):
    table = make_table("keyed")
    table.replace(staged_at_steps(spark, 5))
    with monkeypatch.context() as patch:
        patch.setattr(storage, "touch", stop)
        patch.setattr(storage, "rename", stop)
        for write in (table.replace, table.upsert):
            with pytest.raises(Stopped):
                write(staged_at_steps(spark, 6, 6))
    assert values(table.read(), "step") == [5]
    table.upsert(staged_at_steps(spark, 7))
    assert values(table.read(), "step") == [7]


def test_append_once_is_idempotent_across_compaction(spark, make_table):
    table = make_table("atomic")
    for idempotency_key in ("a", "b", "a"):
        table.append_once(staged_at_steps(spark, 1), idempotency_key)
    table.compact()
    table.append_once(staged_at_steps(spark, 1), "b")
    assert table.read().count() == 2


def test_upsert_writes_only_change_files_until_compaction(spark, make_table):
    table = make_table("keyed")
    table.upsert(staged_at_steps(spark, 10, 20, 30))
    initial_mtimes = get_parquet_mtimes(Path(table.live_folder))
    table.upsert(staged_at_steps(spark, 21, 31, first_id=2))
    table.upsert(
        staged(spark, {"step": 32, "batch_id": None}, {"step": 40}, first_id=3)
    )
    assert initial_mtimes.items() < get_parquet_mtimes(Path(table.live_folder)).items()
    assert values(table.read(), "step", by="id") == [10, 21, 32, 40]
    assert values(table.read().filter("batch_id IS NULL"), "id") == [3]

    table.upsert(table.read().filter("id = 1").withColumn("step", F.expr("step + 1")))
    assert not list(Path(table.live_folder).glob("changes-*"))
    assert values(table.read(), "step", by="id") == [11, 21, 32, 40]


def test_jdbc_read_is_evenly_partitioned_with_skewed_ids(
    spark, make_table, monkeypatch
):
    monkeypatch.setattr(jdbc, "MIN_ROWS_PER_RANGE", 1)
    table = make_table("database")
    ids = [-(2**63), *range(598), 2**63 - 1]
    table.replace(staged(spark, *({"id": row_id} for row_id in reversed(ids))))

    def get_partition_sizes(df):
        return values(df.groupBy(F.spark_partition_id()).count(), "count")

    assert values(table.read(), "id") == ids
    assert get_partition_sizes(table.read()) == pytest.approx([200] * 3, rel=0.3)
    assert get_partition_sizes(
        table.read_range("id", 298, 2**63 - 1)
    ) == pytest.approx([100] * 3, rel=0.3)


def test_jdbc_table_enforces_not_null_and_length_constraints(spark, make_table):
    table = make_table("database")
    table.replace(staged_at_steps(spark, 1))
    for set_clause in ('"amount" = NULL', f""""type" = '{"x" * 65}'"""):
        with pytest.raises(Py4JJavaError, match="cannot accept a NULL|truncation"):
            table._execute(f"UPDATE {table.name} SET {set_clause}")


def test_jdbc_refill_preserves_primary_key(spark, make_table):
    table = make_table("database")
    table.replace(staged_at_steps(spark, 1))
    table.refill(staged_at_steps(spark, 2, 3))
    for write in (table.append, table.refill):
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            write(staged(spark, {"id": 9}, {"id": 9}))
    assert values(table.read(), "step") == [2, 3]


def test_duplicates_from_task_retries_are_never_published(
    spark, make_table, monkeypatch
):
    table = make_table("database")
    duplicate_flags = [True, False, True, True, True]
    original_send = table._send

    def send_and_maybe_duplicate(df, staging_table):
        original_send(df, staging_table)
        if duplicate_flags.pop(0):
            table._execute(f"INSERT INTO {staging_table} SELECT * FROM {staging_table}")

    monkeypatch.setattr(table, "_send", send_and_maybe_duplicate)
    table.replace(staged_at_steps(spark, 1, 2))
    with pytest.raises(IncompleteWriteError):
        table.replace(staged_at_steps(spark, 3))
    assert values(table.read(), "step") == [1, 2]


def test_jdbc_table_name_rejects_sql_injection(spark, database):
    with pytest.raises(ValueError):
        JdbcTable(spark, database, "a; DROP TABLE b", STAGED_SCHEMA)


def test_scratch_dir_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with ScratchDir(spark) as scratch:
        stored_df, odd_count = scratch.store_and_count(
            spark.range(5), where="id % 2 = 1"
        )
        assert (stored_df.count(), odd_count) == (5, 2)
        assert Path(scratch.location).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scratch.location).exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(TxnflowError, match="spark.checkpoint.dir"):
        ScratchDir(cluster_spark)


def test_managed_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.ManagedDir(spark, str(tmp_path))


def test_lease_stays_exclusive_while_holder_is_alive(spark, tmp_path):
    with Lease(spark, str(tmp_path), timeout_sec=2):
        time.sleep(2.5)
        with pytest.raises(LeaseError), Lease(spark, str(tmp_path), timeout_sec=2):
            pass
    with Lease(spark, str(tmp_path)):
        pass


def test_expired_lease_is_taken_over_and_fails_confirmation(spark, tmp_path):
    with Lease(spark, str(tmp_path)) as stale_lease:
        time.sleep(1.1)
        with Lease(spark, str(tmp_path), timeout_sec=1), pytest.raises(LeaseError):
            stale_lease.confirm()


def test_replace_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            ParquetTable(spark, str(path), STAGED_SCHEMA).replace(
                staged_at_steps(spark, 1)
            )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_append_does_not_commit_temporary_files_from_killed_job(spark, make_table):
    table = make_table("parquet")
    staged_at_steps(spark, 1).write.parquet(
        f"{table.name}/_temporary/0/task_of_a_killed_job"
    )
    table.append(staged_at_steps(spark, 2))
    assert values(table.read(), "step") == [2]


def test_upsert_fails_on_concurrent_write_conflict(spark, make_table, monkeypatch):
    table = make_table("keyed")
    concurrent_writer = make_table("keyed")
    table.replace(staged_at_steps(spark, 1))
    monkeypatch.setattr(table, "_revision", lambda: 0)
    concurrent_writer.upsert(staged_at_steps(spark, 2))
    with pytest.raises(OSError):
        table.upsert(staged_at_steps(spark, 3))
    assert values(concurrent_writer.read(), "step") == [2]
