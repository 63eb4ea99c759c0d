"""Catalog of a deployment's tables and their storage locations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from txnflow.schemas import (
    ENRICHED_SCHEMA,
    JOB_EVENTS_SCHEMA,
    JOB_HISTORY_SCHEMA,
    MARK_LOG_SCHEMA,
    REJECTED_SCHEMA,
    STAGED_SCHEMA,
)
from txnflow.sources.database import Database
from txnflow.sources.jdbc import JdbcTable
from txnflow.sources.lease import Lease
from txnflow.sources.mark_store import MarkStore
from txnflow.sources.parquet import AtomicTable, KeyedTable, StagedTable
from txnflow.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables backed by a shared directory and an optional database.

    If a database is configured, it stores the four transaction tables and the published job
    history. High-water marks, job events, leases and all streaming output are always stored in the
    directory.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None
    staged_name: str = "staged_transactions"
    snapshot_name: str = "transaction_snapshot"
    incremental_name: str = "transaction_increments"
    quarantine_name: str = "rejected_transactions"
    history_name: str = "job_history"

    @property
    def staged(self) -> Table:
        if self.database is None:
            return StagedTable(self.spark, self.path(self.staged_name))
        return self._transactions(self.staged_name, STAGED_SCHEMA)

    @property
    def snapshot(self) -> Table:
        return self._transactions(self.snapshot_name, ENRICHED_SCHEMA)

    @property
    def incremental(self) -> Table:
        # Ids are not unique here: this table survives a full reload, which restarts the id sequence.
        return self._transactions(self.incremental_name, ENRICHED_SCHEMA, unique=False)

    @property
    def quarantine(self) -> Table:
        return self._transactions(self.quarantine_name, REJECTED_SCHEMA)

    @property
    def marks(self) -> MarkStore:
        return MarkStore(self.mark_log, self.path("leases"))

    @property
    def mark_log(self) -> AtomicTable:
        return self.table("mark_log", MARK_LOG_SCHEMA)

    @property
    def job_events(self) -> AtomicTable:
        return self.table("job_events", JOB_EVENTS_SCHEMA)

    @property
    def published_history(self) -> JdbcTable | None:
        if self.database is None:
            return None
        return JdbcTable(
            self.spark, self.database, self.history_name, JOB_HISTORY_SCHEMA, key="id"
        )

    def table(self, name: str, schema: StructType) -> AtomicTable:
        """Return a Parquet table in the warehouse directory."""
        return AtomicTable(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, schema: StructType, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Return a Parquet table in the warehouse directory that supports upserts by key."""
        return KeyedTable(self.spark, self.path(name), schema, key_columns)

    def writing(self, name: str) -> Lease:
        """Return a context manager that holds an exclusive write lease on the named table."""
        return Lease(self.spark, self.path(f"leases/table-{name}"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse directory."""
        return f"{self.folder}/{name}"

    def _transactions(
        self, name: str, schema: StructType, unique: bool = True
    ) -> Table:
        if self.database is None:
            return self.table(name, schema)
        return JdbcTable(self.spark, self.database, name, schema, "id", unique)
