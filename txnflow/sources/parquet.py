"""Parquet-backed tables.

`ParquetTable` is a plain directory that any tool can read. `AtomicTable` never exposes partial
writes, `KeyedTable` adds upserts by key, and `StagedTable` holds the staged transactions that loads
append to.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnflow.functions.expressions import aliased_columns
from txnflow.schemas import STAGED_SCHEMA
from txnflow.sources import storage
from txnflow.sources.table import Table

# Matches the entries that Spark and the classes below create in a table directory.
_TABLE_FILES_GLOB = "{part-*,*=*,rows-*,once-*,changes-*,_*,.*.crc,.spark-staging-*}"


class _PathBasedTable(Table):
    """A table identified by its storage path."""

    def _address(self) -> str:
        return storage.qualify_path(self.spark, self.name)

    def _scan(self, directory: str, schema: StructType, **options: bool) -> DataFrame:
        if not storage.exists(self.spark, directory):
            raise FileNotFoundError(f"the table {self.name} does not exist")
        return self.spark.read.schema(schema).parquet(directory, **options)

    def _require_only_table_files(self, directory: str) -> None:
        """Raise if the path holds non-table files, so an overwrite cannot wipe a mistyped path."""
        entry_count = storage.count_matching(self.spark, f"{directory}/*")
        table_entry_count = storage.count_matching(
            self.spark, f"{directory}/{_TABLE_FILES_GLOB}"
        )
        if entry_count != table_entry_count or storage.is_file(self.spark, directory):
            raise FileExistsError(
                f"{directory} holds something other than a table written by Spark"
            )


class ParquetTable(_PathBasedTable):
    """A Parquet file or directory, optionally partitioned by one or more columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        return storage.exists(self.spark, self.name)

    def read(self) -> DataFrame:
        df = self._scan(self.name, self.schema)
        return df.selectExpr(*self.schema.names) if self.partition_by else df

    def replace(self, df: DataFrame) -> None:
        self._require_only_table_files(self.name)
        self._writer(df).save(
            self.name, mode="overwrite", partitionOverwriteMode="static"
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.name} is not partitioned")
        self._writer(df).save(
            self.name, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def append(self, df: DataFrame) -> None:
        with self.appending(df):
            pass

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[Callable[[], None]]:
        # An in-place write would share its temporary directory with any killed job and commit
        # that job's leftover files too.
        with storage.ManagedDir(
            self.spark, f"{self.name}/_incoming-{uuid4().hex}"
        ) as temp_dir:
            temp_path = f"{temp_dir.location}/rows"
            self._writer(df).save(temp_path)
            files = storage.list_data_files(
                self.spark, temp_path, len(self.partition_by)
            )
            delete_fns = [
                temp_dir.hand_over(f"rows/{f}", f"{self.name}/{f}") for f in files
            ]

        def rollback() -> None:
            for delete_file in delete_fns:
                delete_file()

        yield rollback

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._declared(df)
        if not self.partition_by:
            return df.write.format("parquet")
        # Rebalancing coalesces small partitions and splits skewed ones across multiple tasks.
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        return rebalanced_df.write.format("parquet").partitionBy(*self.partition_by)


class AtomicTable(_PathBasedTable):
    """A table with atomic writes: an interrupted write is either fully applied or not at all.

    Overwrites use a blue/green scheme: data is written to the inactive directory, then an empty
    version marker file makes it live. Appends are written to a hidden directory and renamed into
    place, so the file system must support atomic directory renames. Appends may run concurrently,
    but an overwrite must be the only writer.
    """

    # Number of idempotency labels retained by compaction. A stream only replays its last batch.
    _KEPT_LABELS = 32

    @property
    def live_folder(self) -> str:
        """The directory holding the current data. External tools must read it recursively."""
        return self._folder_of(self._version())

    def exists(self) -> bool:
        return storage.count_matching(self.spark, f"{self.live_folder}/[!_.]*") > 0

    def read(self) -> DataFrame:
        return self._scan(self.live_folder, self.schema, recursiveFileLookup=True)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. `df` may be derived from the table itself."""
        self._switch_to(df)

    def append(self, df: DataFrame) -> None:
        self._add(self._declared(df), f"rows-{uuid4().hex}")

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[Callable[[], None]]:
        yield self._add(self._declared(df), f"rows-{uuid4().hex}")

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append idempotently, skipping the write if a recent append used the same label."""
        subdir = f"once-{label}"
        if not storage.exists(self.spark, f"{self.live_folder}/{subdir}"):
            self._add(self._declared(df), subdir)

    def read_labelled(self, label: str) -> DataFrame:
        """Read one `append_once` batch made since the last compaction, without listing others."""
        return self._scan(f"{self.live_folder}/once-{label}", self.schema)

    def compact(self) -> None:
        """Rewrite the table to merge many small files into a few large ones."""
        labels = storage.list_matching(self.spark, f"{self.live_folder}/once-*")
        recent_labels = sorted(labels, key=lambda entry: entry.modified_sec)[
            -self._KEPT_LABELS :
        ]
        self._switch_to(
            self.read(), empty_files=[entry.name for entry in recent_labels]
        )

    def _switch_to(self, df: DataFrame, empty_files: Sequence[str] = ()) -> None:
        version = self._version() + 1
        target_dir = self._folder_of(version)
        self._require_only_table_files(target_dir)
        self._write(self._declared(df), target_dir)
        for marker in (*empty_files, f"_version/{version}"):
            storage.touch(self.spark, f"{target_dir}/{marker}")

    def _add(self, df: DataFrame, subdir: str) -> Callable[[], None]:
        live_dir = self.live_folder
        with storage.ManagedDir(
            self.spark, f"{live_dir}/_incoming-{uuid4().hex}"
        ) as temp_dir:
            self._write(df, f"{temp_dir.location}/rows")
            return temp_dir.hand_over("rows", f"{live_dir}/{subdir}")

    def _write(self, df: DataFrame, directory: str) -> None:
        df.write.parquet(directory, mode="overwrite")

    def _version(self) -> int:
        markers = storage.list_matching(self.spark, f"{self.name}/*/_version/[0-9]*")
        return max((int(marker.name) for marker in markers), default=0)

    def _folder_of(self, version: int) -> str:
        return f"{self.name}/{'green' if version % 2 else 'blue'}"


class StagedTable(AtomicTable):
    """The staged transactions table. Each write also commits per-batch row counts and max IDs.

    A load derives its starting ID and its report from these summaries, so its cost does not grow
    with the table.
    """

    _SUMMARY = "batch_id string, row_count long, last_id long"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STAGED_SCHEMA)

    def largest(self, column: str) -> int | None:
        summary_df = self._summaries() if column == "id" else None
        if summary_df is None:
            return super().largest(column)
        return summary_df.selectExpr("max(last_id)").collect()[0][0]

    def count_by(self, column: str) -> DataFrame:
        summary_df = self._summaries() if column == "batch_id" else None
        if summary_df is None:
            return super().count_by(column)
        return summary_df.groupBy("batch_id").agg(
            *aliased_columns(row_count="sum(row_count)")
        )

    def _write(self, df: DataFrame, directory: str) -> None:
        super()._write(df, directory)
        aggregates = aliased_columns(row_count="count(*)", last_id="max(id)")
        summary_df = (
            self._scan(directory, self.schema).groupBy("batch_id").agg(*aggregates)
        )
        summary_df.write.parquet(f"{directory}/_summary/batches")

    def _summaries(self) -> DataFrame | None:
        """Read the batch summaries, or return None if there are none or any write lacks one.

        Writes made through a plain `AtomicTable` have no summary.
        """
        patterns = []
        for write_glob in (self.live_folder, f"{self.live_folder}/{{rows,once}}-*"):
            write_count = storage.count_matching(self.spark, f"{write_glob}/_SUCCESS")
            if write_count != storage.count_matching(
                self.spark, f"{write_glob}/_summary"
            ):
                return None
            patterns += [f"{write_glob}/_summary/batches"] if write_count else []
        return (
            self.spark.read.schema(self._SUMMARY).parquet(*patterns)
            if patterns
            else None
        )


class KeyedTable(AtomicTable):
    """An atomic table with a unique, non-null key.

    Upserts are merge-on-read: only the changed rows are written, and reads merge them with the base
    data. The table is compacted every `compact_after` upserts to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        if not self._revision():
            return super().read()
        read_schema = StructType(list(self.schema)).add("_revision", "integer")
        stored_df = self._scan(self.live_folder, read_schema, recursiveFileLookup=True)
        changes_df = stored_df.filter("_revision IS NOT NULL")
        latest_row = F.expr(
            f"max_by(struct({', '.join(self.schema.names)}), _revision) AS newest"
        )
        latest_df = changes_df.groupBy(*self.key).agg(latest_row).select("newest.*")
        unchanged_df = stored_df.filter("_revision IS NULL").join(
            changes_df, self.key, "left_anti"
        )
        return latest_df.unionByName(unchanged_df.drop("_revision"))

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert rows with new keys and replace rows with existing keys.

        `df` must not contain duplicate keys, and may be derived from the table itself.
        """
        if not self.exists():
            self.replace(df)
            return
        revision = self._revision() + 1
        changes_df = self._declared(df).withColumn("_revision", F.lit(revision))
        self._add(changes_df, f"changes-{revision}")
        if revision >= self.compact_after:
            self.compact()

    def _revision(self) -> int:
        return storage.count_matching(self.spark, f"{self.live_folder}/changes-*")
