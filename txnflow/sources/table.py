"""Storage-agnostic table interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnflow.functions.cursors import Cursor, cursor_range_predicate
from txnflow.sources.literal import create_literal_df
from txnflow.sources.scratch import ScratchDir


class RangeStats(NamedTuple):
    """Row count and maximum cursor value of a range of rows."""

    row_count: int
    largest: Cursor | None


class Table(ABC):
    """A named table with a declared schema. Writes create the table if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name!r})"

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows with the declared columns. Fails if the table does not exist."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, including its definition."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""

    def refill(self, df: DataFrame) -> None:
        """Overwrite the rows, preserving indexes, grants and other table metadata."""
        self.replace(df)

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[Callable[[], None]]:
        """Append rows and yield a callback that rolls back the append."""
        with ScratchDir(self.spark) as scratch:
            appended_df = scratch.store(self._declared(df))
            self.append(appended_df)
            yield lambda: self.refill(scratch.store(self.read().exceptAll(appended_df)))

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read() if self.exists() else create_literal_df(self.spark, self.schema)
        )

    def read_range(
        self, column: str, above: Cursor | None, up_to: Cursor | None
    ) -> DataFrame:
        """Read rows where `above < column <= up_to`, including nulls if there is no lower bound."""
        return self.read().filter(cursor_range_predicate(column, above, up_to))

    def extent(self, column: str, above: Cursor | None = None) -> RangeStats:
        """Return the row count and maximum of `column` for rows where it exceeds `above`."""
        range_df = self.read_range(column, above, None)
        return RangeStats(*range_df.agg(F.expr("count(*)"), F.max(column)).collect()[0])

    def largest(self, column: str) -> Cursor | None:
        """Return the maximum value of a column."""
        return self.extent(column).largest

    def count_by(self, column: str) -> DataFrame:
        """Return the `row_count` for each distinct value of a column, including null."""
        return self.read().groupBy(column).agg(F.expr("count(*) AS row_count"))

    def overlaps(self, other: "Table") -> bool:
        """Return whether the tables share a location or one is nested inside the other."""
        self_prefix = f"{self._address()}/"
        other_prefix = f"{other._address()}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def _address(self) -> str:
        return self.name.lower()

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the declared schema's order and types."""
        return df.selectExpr(*self.schema.names).to(self.schema.toNullable())


def require_no_overlap(source: Table, target: Table) -> None:
    """Raise ValueError if a job would overwrite or write into its own source table."""
    if source.overlaps(target):
        raise ValueError(f"target {target.name} overlaps source {source.name}")
