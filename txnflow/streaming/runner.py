"""Helpers for creating streaming sources and running queries with the `availableNow` trigger."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from txnflow.session import default_settings, is_local

PROGRESS_POLL_SEC = 5

# State grows with the number of accounts and jobs, so use RocksDB to keep it off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files over a week older than the newest, which can skip moved-in files.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}

BatchHandler = Callable[[DataFrame, str], None]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory and its subdirectories.

    `options` are passed to the file source; use `maxBytesPerTrigger` to split a backlog into
    smaller micro-batches.
    """
    reader = spark.readStream.schema(schema).options(**(FILE_SOURCE_OPTIONS | options))
    return reader.parquet(path, recursiveFileLookup=True)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that triggers one new micro-batch per run, for jobs that list their own input."""
    return spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> list[StreamingQueryProgress]:
    """Process all data available since the last checkpoint and return each micro-batch's progress."""
    return _await_query(_start_query(spark, writer, checkpoint))


def run_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Call `handler` with each micro-batch of new or updated rows and its batch label.

    A batch may be replayed after a restart, with the same rows and the same label. Labels are
    unique across all batches and queries, so they can be used as idempotency keys.
    """
    query_id_future = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"{query_id_future.result()}-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    query = _start_query(stream_df.sparkSession, writer, checkpoint)
    query_id_future.set_result(query.id)
    _await_query(query)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition commits a state store per batch, so avoid the default of 200.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)


def _await_query(query: StreamingQuery) -> list[StreamingQueryProgress]:
    progress_by_batch_id, finished = {}, False
    try:
        while not finished:
            finished = query.awaitTermination(PROGRESS_POLL_SEC)
            # `recentProgress` retains only the latest batches, so accumulate it on every poll.
            progress_by_batch_id.update(
                {batch.batchId: batch for batch in query.recentProgress}
            )
    finally:
        query.stop()
    return list(progress_by_batch_id.values())
