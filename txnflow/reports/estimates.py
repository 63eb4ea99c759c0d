"""Approximate daily metrics from mergeable sketches: one scan, and only sketches are shuffled."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.functions.transactions import step_to_day
from txnflow.operators.validate import filter_valid_staged
from txnflow.schemas import MONEY_TYPE

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_PRECISION = 15

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_PRECISION = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch tracking this many accounts has a count error below 0.03% of all rows.
TRACKED_ACCOUNTS = 10_000
COUNT_RELATIVE_ERROR = 0.0005
HEAVY_HITTER_THRESHOLD = 0.005

# Pre-merge sketches in groups of 1024 partitions, so that no single task has to merge them all.
_TASK_GROUP = "spark_partition_id() DIV 1024"


def approx_active_accounts(staged: DataFrame) -> DataFrame:
    """Estimate distinct senders and receivers per day, and senders over the trailing 7 days."""
    daily_sketches = (
        filter_valid_staged(staged)
        .groupBy(*aliased_columns(day=step_to_day()))
        .agg(
            *aliased_columns(
                day_rows="count(*)",
                sent=f"hll_sketch_agg(nameorig, {DISTINCT_PRECISION})",
                received=f"hll_sketch_agg(namedest, {DISTINCT_PRECISION})",
            )
        )
    )
    same_day_filter = "FILTER (WHERE day = transaction_day)"
    return (
        daily_sketches.selectExpr(
            "*", "explode(sequence(day, day + 6)) AS transaction_day"
        )
        .groupBy("transaction_day")
        .agg(
            *aliased_columns(
                row_count=f"max(day_rows) {same_day_filter}",
                senders=f"max(hll_sketch_estimate(sent)) {same_day_filter}",
                receivers=f"max(hll_sketch_estimate(received)) {same_day_filter}",
                senders_7d="hll_sketch_estimate(hll_union_agg(sent))",
            )
        )
        .filter("row_count IS NOT NULL")
    )


def approx_amount_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of the amount per day and type.

    The sketch stores integer cents, so each estimate exactly equals an amount in the data.
    """
    sketch_sql = f"kll_sketch_agg_bigint(bigint(amount * 100), {QUANTILE_PRECISION})"
    quantile_exprs = {
        name: f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS {MONEY_TYPE})"
        for name, rank in QUANTILES.items()
    }
    return (
        filter_valid_staged(staged)
        .groupBy(*aliased_columns(transaction_day=step_to_day()), "type")
        .agg(*aliased_columns(row_count="count(*)", cents=sketch_sql))
        .select(
            "transaction_day", "type", "row_count", *aliased_columns(**quantile_exprs)
        )
    )


def approx_heavy_receivers(
    staged: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find all destination accounts with at least `min_share` of the rows, with estimated counts.

    The result may include false positives that fall short by less than 0.1% of the rows.
    """
    if not 2 * COUNT_RELATIVE_ERROR <= min_share <= 1:
        raise ValueError(
            f"the share must be from {2 * COUNT_RELATIVE_ERROR} to 1, not {min_share}"
        )
    threshold = min_share - COUNT_RELATIVE_ERROR
    sketch_sql = f"approx_top_k_accumulate(namedest, {TRACKED_ACCOUNTS})"
    merge_sql = f"approx_top_k_combine(sketch, {TRACKED_ACCOUNTS})"
    return (
        filter_valid_staged(staged)
        .selectExpr("namedest", f"{_TASK_GROUP} AS task_group")
        .groupBy("task_group")
        .agg(*aliased_columns(group_rows="count(*)", sketch=sketch_sql))
        # Group by a constant: a global aggregate emits a row even for empty input, and Spark
        # cannot merge zero sketches.
        .groupBy(*aliased_columns(everything="true"))
        .agg(*aliased_columns(total_rows="sum(group_rows)", merged=merge_sql))
        .selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(merged, {int(2 / threshold)}))"
        )
        .filter(f"count >= {threshold}D * total_rows")
        .selectExpr("item AS namedest", "count AS estimated_rows", "total_rows")
    )
