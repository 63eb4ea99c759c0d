"""Run NumPy code on documents inside Spark tasks, using size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnflow.llm.arrays import lengths_to_offsets, run_offsets
from txnflow.shipping import ship_library

# Intermediate arrays take roughly ten times as much memory as the input text.
SLICE_BYTES = 2 * 2**20
# Both the JVM and the Python worker hold each batch off-heap. This overrides Spark's 64 MB default
# unless the session sets its own value.
BATCH_BYTES = 8 * 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

type Columns = Mapping[str, Any]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch of `df`. It must yield mappings of column name to values.

    Every task gets its own copy of `func`, including any cache that it references.
    """
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
                # Arrow's pool retains freed memory, leaving it unavailable to NumPy and the JVM.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to slices holding about SLICE_BYTES of `text`. Documents are never split."""
    return map_batches(df, lambda batch: map(func, _slice_batch(batch)), schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def _prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )[:-1]
    slice_offsets = run_offsets(byte_offsets // SLICE_BYTES)
    return (
        batch.slice(start, end - start)
        for start, end in zip(slice_offsets, slice_offsets[1:])
    )
