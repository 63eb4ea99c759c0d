"""Relational database tables accessed over JDBC.

Spark commits each partition of a JDBC write independently, so a failed job leaves a partial write,
and a task retried after its commit inserts duplicates. Rows are therefore loaded into a staging
table, validated by row count, and then published in a single transaction.
"""

import logging
import re
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from txnflow.errors import IncompleteWriteError
from txnflow.functions.cursors import Cursor, cursor_range_predicate
from txnflow.metrics import write_and_count
from txnflow.schemas import JOB_TEXT_LIMITS, TEXT_LIMITS
from txnflow.sources.database import Database
from txnflow.sources.scratch import ScratchDir, materialize_unless_small
from txnflow.sources.table import RangeStats, Table

log = logging.getLogger(__name__)

INSERT_BATCH_ROWS = 5000
FETCH_ROWS = 10_000
MAX_WRITE_ATTEMPTS = 3
# Key ranges with more rows than this are split until each connection has several ranges.
MIN_ROWS_PER_RANGE = 10_000
RANGES_PER_CONNECTION = 8

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)
_SQL_TYPES = {
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE PRECISION",
}
_DERBY_MAX_VARCHAR = "VARCHAR(32672)"


class JdbcTable(Table):
    """A database table such as `public.transactions`.

    Tables created by this class get the schema's types, string lengths and NOT NULL constraints.
    `key` becomes the primary key, or a plain index if `unique` is false, and reads are
    range-partitioned on it. Without a key, a read uses a single connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: str | None = None,
        unique: bool = True,
    ) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        super().__init__(spark, name, schema)
        self.database = database
        self.key = key
        self.unique = unique

    def exists(self) -> bool:
        return self.database.has_table(self.spark, self.name)

    def read(self) -> DataFrame:
        return self._read_where("1 = 1")

    def read_range(
        self, column: str, above: Cursor | None, up_to: Cursor | None
    ) -> DataFrame:
        condition = _greater_than_sql(column, above)
        if up_to is not None:
            condition += (
                f' AND ("{column}" <= {_to_sql_literal(up_to)} OR "{column}" IS NULL)'
            )
        return self._read_where(condition).filter(
            cursor_range_predicate(column, above, up_to)
        )

    def extent(self, column: str, above: Cursor | None = None) -> RangeStats:
        aggregates = f'COUNT(*) AS n, MAX("{column}") AS largest'
        from_clause = f"{self.name} WHERE {_greater_than_sql(column, above)}"
        return RangeStats(
            *self._query(f"SELECT {aggregates} FROM {from_clause}").collect()[0]
        )

    def largest(self, column: str) -> Cursor | None:
        return self._query(
            f'SELECT MAX("{column}") AS largest FROM {self.name}'
        ).collect()[0][0]

    def count_by(self, column: str) -> DataFrame:
        count_query = (
            f'SELECT "{column}", COUNT(*) AS n FROM {self.name} GROUP BY "{column}"'
        )
        return self._query(count_query).selectExpr(column, "bigint(n) AS row_count")

    def replace(self, rows: DataFrame) -> None:
        with self._side_table(rows) as staging:
            drop_sql = [f"DROP TABLE {self.name}"] if self.exists() else []
            if self.database.is_derby:
                publish_sql = [self._create(self.name), self._copy(staging)]
            else:
                publish_sql = [
                    f"ALTER TABLE {staging} RENAME TO {self.name.rpartition('.')[2]}"
                ]
            self._execute(*drop_sql, *publish_sql, *self._add_key())

    def append(self, rows: DataFrame) -> None:
        with self.appending(rows):
            pass

    @contextmanager
    def appending(self, rows: DataFrame) -> Iterator[Callable[[], None]]:
        with self._side_table(rows) as staging:
            self._execute(*self._create_if_absent(), self._copy(staging))
            yield lambda: self._execute(
                *self._delete_matches(staging, list(self.schema))
            )

    def refill(self, rows: DataFrame) -> None:
        with self._side_table(rows) as staging:
            setup_sql = self._create_if_absent() or [f"TRUNCATE TABLE {self.name}"]
            self._execute(*setup_sql, self._copy(staging))

    def upsert(self, rows: DataFrame) -> None:
        """Atomically insert rows with new keys and replace rows with existing keys."""
        with self._side_table(rows) as staging:
            setup_sql = self._create_if_absent() or self._delete_matches(
                staging, [self.schema[self.key]]
            )
            self._execute(*setup_sql, self._copy(staging))

    def create_index(self, column: str) -> None:
        self._execute(_create_index_sql(self.name, column))

    def has_index(self, column: str) -> bool:
        """Return whether any index on the table covers the column."""
        return column in self.database.indexed_columns(self.spark, self.name)

    def _address(self) -> str:
        return f"{self.database.url}#{self.name.lower()}"

    @contextmanager
    def _side_table(self, rows: DataFrame) -> Iterator[str]:
        """Yield a new staging table holding exactly `rows`, and drop it on exit unless renamed."""
        schema, dot, _ = self.name.rpartition(".")
        staging = f"{schema}{dot}incoming_{uuid4().hex}"
        self._execute(self._create(staging, is_side=True))
        try:
            with ScratchDir(self.spark) as scratch:
                # Write parallelism is capped, so materialize file-based input on all cores first.
                rows = self._declared(rows)
                self._fill(
                    staging,
                    (
                        materialize_unless_small(rows, scratch)
                        if rows.inputFiles()
                        else rows
                    ),
                )
            yield staging
        finally:
            if self.database.has_table(self.spark, staging):
                self._execute(f"DROP TABLE {staging}")

    def _fill(self, staging: str, rows: DataFrame) -> None:
        for _ in range(MAX_WRITE_ATTEMPTS):
            sent_count = write_and_count(
                rows, lambda observed_df: self._send(observed_df, staging)
            )
            with self.database.transaction(self.spark) as session:
                stored_count = session.integer(f"SELECT COUNT(*) FROM {staging}")
            if stored_count == sent_count:
                return
            log.warning(
                "sent %d rows for %s, but %d arrived",
                sent_count,
                self.name,
                stored_count,
            )
            self._execute(f"TRUNCATE TABLE {staging}")
        raise IncompleteWriteError(
            f"could not load the rows for {self.name} exactly once"
        )

    def _send(self, rows: DataFrame, staging: str) -> None:
        # The writer's `numPartitions` option plans the query early, making observed row counts 0.
        writer = rows.coalesce(self.database.connections).write.format("jdbc")
        writer.options(**self.database.options).save(
            mode="append",
            url=self.database.url,
            dbtable=staging,
            batchsize=INSERT_BATCH_ROWS,
        )

    def _create(self, table: str, is_side: bool = False) -> str:
        column_defs = (
            f'"{c.name}" {self._sql_type(c, is_side)}{"" if c.nullable else " NOT NULL"}'
            for c in self.schema
        )
        return f"CREATE TABLE {table} ({', '.join(column_defs)})"

    def _create_if_absent(self) -> list[str]:
        return [] if self.exists() else [self._create(self.name), *self._add_key()]

    def _sql_type(self, column: StructField, is_side: bool) -> str:
        spark_type = column.dataType.simpleString()
        if spark_type != "string":
            return _SQL_TYPES.get(spark_type, spark_type.upper())
        max_length = (TEXT_LIMITS | JOB_TEXT_LIMITS).get(column.name)
        if not self.database.is_derby:
            return f"VARCHAR({max_length})" if max_length else "TEXT"
        # Derby accepts null strings from Spark only as CLOBs, and measures length in UTF-16 units.
        if column.nullable and (is_side or not max_length):
            return "CLOB"
        return f"VARCHAR({2 * max_length})" if max_length else _DERBY_MAX_VARCHAR

    def _add_key(self) -> list[str]:
        if self.key is None or not self.unique:
            return [_create_index_sql(self.name, self.key)] if self.key else []
        alter_sql = f"ALTER TABLE {self.name} ADD"
        if not self._is_padded(self.schema[self.key]):
            return [f'{alter_sql} PRIMARY KEY ("{self.key}")']
        return [
            f'{alter_sql} key_length INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("{self.key}"))',
            f'{alter_sql} PRIMARY KEY ("{self.key}", key_length)',
        ]

    def _is_padded(self, column: StructField) -> bool:
        """Return whether equality needs a length check because Derby ignores trailing spaces."""
        return self.database.is_derby and isinstance(column.dataType, StringType)

    def _from_side(self, staging: str, column: StructField) -> str:
        column_ref = f'{staging}."{column.name}"'
        types_match = self._sql_type(column, is_side=True) == self._sql_type(
            column, is_side=False
        )
        return (
            column_ref if types_match else f"CAST({column_ref} AS {_DERBY_MAX_VARCHAR})"
        )

    def _copy(self, staging: str) -> str:
        column_list = ", ".join(f'"{name}"' for name in self.schema.names)
        select_list = ", ".join(
            self._from_side(staging, column) for column in self.schema
        )
        return f"INSERT INTO {self.name} ({column_list}) SELECT {select_list} FROM {staging}"

    def _delete_matches(self, staging: str, columns: list[StructField]) -> list[str]:
        def null_safe_equals(column: StructField) -> str:
            target = f'{self.name}."{column.name}"'
            source = self._from_side(staging, column)
            equality = f"{target} = {source}"
            if self._is_padded(column):
                equality += f" AND LENGTH({target}) = LENGTH({source})"
            return (
                f"({equality} OR {target} IS NULL AND {source} IS NULL)"
                if column.nullable
                else equality
            )

        subquery = f"SELECT 1 FROM {staging} WHERE {' AND '.join(map(null_safe_equals, columns))}"
        index_sql = [_create_index_sql(staging, self.key)] if self.key else []
        return [*index_sql, f"DELETE FROM {self.name} WHERE EXISTS ({subquery})"]

    def _read_where(self, condition: str) -> DataFrame:
        """Read in disjoint key ranges. The outer ranges are unbounded, so each row is read once."""
        split_points = self._key_cuts(condition)
        key = f'"{self.key}"'
        connections = self.database.connections
        lower_bounds = ["1 = 1", *(f"{key} > {point}" for point in split_points)]
        upper_bounds = [*(f"{key} <= {point}" for point in split_points), "1 = 1"]
        ranges = [
            f"{condition} AND {lo} AND {hi}"
            for lo, hi in zip(lower_bounds, upper_bounds)
        ]
        ranges += [f"{condition} AND {key} IS NULL"] if split_points else []
        # Assign ranges round-robin so that dense key regions are spread across connections.
        predicates = [
            pred
            for offset in range(connections)
            for pred in ranges[offset::connections]
        ]
        df = self._reader().jdbc(self.database.url, self.name, predicates=predicates)
        return self._declared(df).coalesce(connections)

    def _key_cuts(self, condition: str) -> list[int | str]:
        """Compute split points by bisecting large key ranges, using cheap index lookups."""
        if self.key is None:
            return []
        if isinstance(self.schema[self.key].dataType, StringType):
            # String keys are usually UUIDs, whose leading hex digits are uniformly distributed.
            step = max(256 // self.database.connections, 1)
            return [f"'{prefix:02x}'" for prefix in range(step, 256, step)]
        key = f'"{self.key}"'
        with self.database.transaction(self.spark) as session:

            def get_bounds(predicate: str) -> tuple[int | None, int | None]:
                from_clause = f"FROM {self.name} WHERE {predicate}"
                return tuple(
                    session.integer(f"SELECT {f}({key}) {from_clause}")
                    for f in ("MIN", "MAX")
                )

            def should_split(low: int, high: int) -> bool:
                key_sql = f"SELECT {key} FROM {self.name} WHERE {key} >= {low} AND {key} <= {high}"
                probe_sql = f"{key_sql} OFFSET {MIN_ROWS_PER_RANGE} ROWS FETCH FIRST 1 ROWS ONLY"
                return session.integer(probe_sql) is not None

            pending = deque([get_bounds(condition)])
            split_points = []
            while (
                pending
                and len(split_points)
                < RANGES_PER_CONNECTION * self.database.connections
            ):
                low, high = pending.popleft()
                if low != high and should_split(low, high):
                    split_points.append((low + high) // 2)
                    pending.append(
                        get_bounds(f"{key} >= {low} AND {key} <= {split_points[-1]}")
                    )
                    pending.append(
                        get_bounds(f"{key} > {split_points[-1]} AND {key} <= {high}")
                    )
        return sorted(split_points)

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            fetchsize=FETCH_ROWS,
            preferTimestampNTZ=True,
            # Derby ignores trailing spaces in string comparisons, so filter in Spark instead.
            pushDownPredicate=not self.database.is_derby,
        )
        return reader.options(**self.database.options)

    def _query(self, query: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().load(url=self.database.url, query=query)

    def _execute(self, *statements: str) -> None:
        with self.database.transaction(self.spark) as session:
            for statement in statements:
                session.execute(statement)


def _create_index_sql(table: str, column: str) -> str:
    return f'CREATE INDEX index_{uuid4().hex} ON {table} ("{column}")'


def _greater_than_sql(column: str, value: Cursor | None) -> str:
    return "1 = 1" if value is None else f'"{column}" > {_to_sql_literal(value)}'


def _to_sql_literal(value: Cursor) -> str:
    if isinstance(value, datetime):
        return f"CAST('{value.isoformat(' ', 'microseconds')}' AS TIMESTAMP)"
    if isinstance(value, date):
        return f"CAST('{value.isoformat()}' AS DATE)"
    return f"{value:d}"
