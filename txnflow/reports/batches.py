"""Batch-level reports on the staged table: row counts, validation failures, drift and overlaps."""

import math

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.functions.transactions import bucketize_amount
from txnflow.operators.copies import group_by_transaction
from txnflow.operators.validate import (
    IS_VALID_STAGED,
    STAGED_RULES,
    violation_sql,
    filter_valid_staged,
)
from txnflow.scaling.joins import join_many_to_many, lookup
from txnflow.scaling.running import row_number, with_running_aggregates
from txnflow.scaling.sizing import get_shuffle_partitions
from txnflow.schemas import BUSINESS_COLUMNS
from txnflow.sources.scratch import ScratchDir, materialize, materialize_unless_small

# Bounds the fan-out of a single row: two full buckets explode into about 65,000 pairs.
BATCHES_PER_BUCKET = 256


def rows_by_batch(staged: DataFrame) -> DataFrame:
    """Count the rows in each batch, valid or not, with `list_no` ranking the largest first."""
    order_by = ["-row_count", "batch_id IS NULL", "batch_id"]
    batch_sizes = staged.groupBy("batch_id").agg(*aliased_columns(row_count="count(*)"))
    return with_running_aggregates(
        materialize_unless_small(batch_sizes), [], order_by, list_no=row_number()
    )


def validation_rule_counts(staged: DataFrame) -> DataFrame:
    """Count the rows read, the valid rows and the violations of each rule per batch."""
    violation_counts = {
        f"bad_{name}": f"count_if({violation_sql(rule)})"
        for name, rule in STAGED_RULES.items()
    }
    counts = aliased_columns(
        rows_read="count(*)",
        rows_valid=f"count_if({IS_VALID_STAGED})",
        **violation_counts,
    )
    return staged.groupBy("batch_id").agg(*counts)


def batch_mix_drift(staged: DataFrame) -> DataFrame:
    """Measure each batch's drift from the table's distribution of types and amount categories.

    The metric is total variation distance, from 0 to 1: half the sum of absolute differences in
    share. Both distributions sum to 1, so this equals the sum of the positive differences, and
    combinations missing from a batch need no rows.
    """
    group_keys = ["type", "band"]
    counts = materialize_unless_small(
        filter_valid_staged(staged)
        .groupBy("batch_id", "type", *aliased_columns(band=bucketize_amount()))
        .count()
    )
    # One row per type and amount category.
    overall_shares = (
        counts.groupBy(*group_keys)
        .agg(*aliased_columns(cell_rows="sum(count)"))
        .selectExpr(*group_keys, "cell_rows / sum(cell_rows) OVER () AS overall_share")
    )
    distance_sql = "sum(greatest(share - overall_share, 0D))"
    return (
        counts.selectExpr(
            "*", "count / sum(count) OVER (PARTITION BY batch_id) AS share"
        )
        .join(overall_shares.hint("broadcast"), group_keys)
        .groupBy("batch_id")
        .agg(*aliased_columns(valid_rows="sum(count)", distance=distance_sql))
    )


def batch_overlaps(
    staged: DataFrame, batches_per_bucket: int = BATCHES_PER_BUCKET
) -> DataFrame:
    """Find pairs of batches that share transactions, e.g. because a slice was appended twice.

    Batches are hashed into buckets of about `batches_per_bucket`, which bounds array sizes without
    affecting the result. Transactions are counted by the sets of batches that contain them, within
    one bucket or across two. Pairs are then generated once per distinct set, not per transaction.
    """
    spark = staged.sparkSession
    batched_rows = staged.filter("batch_id IS NOT NULL")
    num_buckets = max(
        1,
        math.ceil(
            batched_rows.select("batch_id").distinct().count() / batches_per_bucket
        ),
    )
    bucketed = batched_rows.selectExpr(
        *BUSINESS_COLUMNS,
        "batch_id",
        f"pmod(xxhash64(batch_id), {num_buckets}) AS part",
    )
    txn_batches = group_by_transaction(bucketed, "part").agg(
        *aliased_columns(batches="sort_array(collect_set(batch_id))")
    )
    with ScratchDir(spark) as scratch:
        txn_batches = scratch.store(txn_batches) if num_buckets > 1 else txn_batches
        batch_sets = materialize(txn_batches.groupBy("batches").count())
        overlaps = batch_sets.filter("size(batches) > 1").selectExpr(
            "*", "batches AS partners"
        )
        if num_buckets > 1:
            overlaps = overlaps.unionByName(
                materialize(_count_cross_bucket_overlaps(txn_batches, scratch))
            )
    pairs = (
        overlaps.repartition(get_shuffle_partitions(spark), "batches", "partners")
        .selectExpr("*", "batches = partners AS is_same_set")
        .selectExpr("*", "explode(batches) AS batch")
        .selectExpr("*", "explode(partners) AS partner")
        .filter("batch < partner OR NOT is_same_set")
        .groupBy(
            *aliased_columns(
                batch_a="least(batch, partner)", batch_b="greatest(batch, partner)"
            )
        )
        .agg(*aliased_columns(shared_transactions="sum(count)"))
    )
    batch_sizes = (
        batch_sets.selectExpr("explode(batches) AS batch", "count")
        .groupBy("batch")
        .sum()
    )
    return (
        pairs.join(batch_sizes.toDF("batch_a", "transactions_a"), "batch_a")
        .join(batch_sizes.toDF("batch_b", "transactions_b"), "batch_b")
        .selectExpr(*pairs.columns, "transactions_a", "transactions_b")
    )


def _count_cross_bucket_overlaps(
    txn_batches: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Count the transactions each set of `batches` shares with `partners` in a later bucket."""
    keyed = txn_batches.selectExpr(
        f"struct({', '.join(BUSINESS_COLUMNS)}) AS key", "part", "batches"
    )
    # Prefilter by hash to cheaply drop the many transactions that occur in only one bucket.
    # The self-join still compares full keys.
    hashed = keyed.selectExpr("*", "xxhash64(key) AS key_hash")
    duplicate_hashes = scratch.store(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    candidates = scratch.store(
        lookup(
            hashed, duplicate_hashes, ["key_hash"], spread_by="part", how="left_semi"
        ).drop("key_hash")
    )
    later_candidates = candidates.toDF("key", "later_part", "partners")
    return (
        join_many_to_many(
            candidates, later_candidates, ["key"], spread_by=("part", "later_part")
        )
        .filter("part < later_part")
        .groupBy("batches", "partners")
        .count()
    )
