"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of a loop, fixes values that would differ
if computed again, and tells the optimizer its true size.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from txnflow.errors import TxnflowError
from txnflow.functions.expressions import aliased_columns
from txnflow.scaling.sizing import fits_single_split
from txnflow.session import is_local
from txnflow.sources.storage import ManagedDir


class ScratchDir(ManagedDir):
    """A shared temporary directory, deleted after its `with` block or on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, f"{_get_scratch_root(spark)}/txnflow-{uuid4().hex}")
        self._names: dict[DataFrame, str] = {}

    def path(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return f"{self.location}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet in this directory and return a DataFrame that reads it."""
        name = uuid4().hex
        df.write.parquet(self.path(name))
        stored_df = df.sparkSession.read.schema(df.schema).parquet(self.path(name))
        self._names[stored_df] = name
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete tables returned by `store` that are no longer needed, such as past iterations."""
        for df in stored_dfs:
            self.remove_part(self._names.pop(df))

    def store_and_measure(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Materialize `df` and compute the given aggregates during the write."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, *aliased_columns(**aggregates)))
        return stored_df, observation.get

    def store_and_count(
        self, df: DataFrame, where: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize `df` and count the rows that match `where`."""
        stored_df, metrics = self.store_and_measure(df, matches=f"count_if({where})")
        return stored_df, metrics["matches"]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` in a scratch table that lasts until the application exits."""
    return ScratchDir(df.sparkSession).store(df)


def materialize_unless_small(
    df: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Materialize `df` unless its input is small enough that recomputing it is cheaper."""
    return (
        df
        if fits_single_split(df)
        else (scratch or ScratchDir(df.sparkSession)).store(df)
    )


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise TxnflowError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="txnflow-"))
    return context.getCheckpointDir()
