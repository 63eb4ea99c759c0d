"""Streaming jobs that write transactions to append-only tables."""

import logging

from pyspark.sql import DataFrame, Observation

from txnflow.functions.expressions import aliased_columns
from txnflow.metrics import RunMetrics, Stopwatch, get_observed_metrics
from txnflow.operators.enrich import validate_and_enrich
from txnflow.operators.validate import valid_transactions
from txnflow.schemas import BUSINESS_COLUMNS
from txnflow.sources.parquet import AtomicTable, ParquetTable
from txnflow.sources.scratch import ScratchDir
from txnflow.streaming.pruning import (
    build_step_range_predicate,
    observe_batch_days,
    prefilter_by_batch_keys,
)
from txnflow.streaming.runner import run_available_now, run_foreach_batch

log = logging.getLogger(__name__)


def incremental_stream(
    staged: DataFrame, target: ParquetTable, checkpoint: str
) -> RunMetrics:
    """Append the valid, enriched rows of every new file exactly once.

    Progress is tracked by file rather than by high-water mark, so late-arriving rows are included
    and the target matches the snapshot.
    """
    stopwatch = Stopwatch()
    count_exprs = aliased_columns(row_count="count(*)")
    enriched_df = validate_and_enrich(staged.observe("read", *count_exprs)).observe(
        "written", *count_exprs
    )
    writer = enriched_df.writeStream.format("parquet").option("path", target.name)
    if target.partition_by:
        writer = writer.partitionBy(*target.partition_by)
    batch_metrics = [
        batch.observedMetrics
        for batch in run_available_now(target.spark, writer, checkpoint)
    ]
    metrics = stopwatch.metrics(
        rows_read=sum(batch["read"].row_count for batch in batch_metrics if batch),
        rows_written=sum(
            batch["written"].row_count for batch in batch_metrics if batch
        ),
    )
    log.info("streamed into %s: %s", target.name, metrics)
    return metrics


def deduplicate_stream(staged: DataFrame, target: AtomicTable, checkpoint: str) -> None:
    """Append the first occurrence of each valid transaction, dropping duplicates however late.

    Each micro-batch is anti-joined against the target. A streaming `dropDuplicates` would keep a
    second copy of the target in state indefinitely and shuffle all duplicates of a transaction to
    a single task.
    """

    def append_new_rows(batch_df: DataFrame, batch_label: str) -> None:
        new_df = batch_df.distinct()
        with ScratchDir(target.spark) as scratch:
            if target.exists():
                # Collect the batch's days in the same scan that builds the Bloom filter.
                days_observation = Observation()
                observed_df = observe_batch_days(batch_df, days_observation)
                candidates_df = prefilter_by_batch_keys(
                    target.read(), observed_df, BUSINESS_COLUMNS, scratch
                )
                existing_df = candidates_df.filter(
                    build_step_range_predicate(
                        batch_df, noted=get_observed_metrics(days_observation)
                    )
                )
                new_df = new_df.join(existing_df, new_df.columns, "left_anti")
            target.append_once(new_df.sortWithinPartitions("step"), batch_label)

    transactions_df = valid_transactions(staged).select(*BUSINESS_COLUMNS)
    run_foreach_batch(transactions_df, append_new_rows, checkpoint)
