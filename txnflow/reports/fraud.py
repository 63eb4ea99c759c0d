"""Fraud indicators for single transactions and transaction pairs. Only valid rows are included."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import sum_money, aliased_columns
from txnflow.functions.transactions import STEPS_PER_DAY
from txnflow.operators.cash_outs import (
    WINDOW_STEPS,
    find_latest_matches,
    select_transfers_and_cash_outs,
)
from txnflow.operators.validate import filter_valid_staged
from txnflow.scaling.joins import SkewedKey

# Split each account's steps into buckets of this many lookbacks to bound window partition size.
LOOKBACKS_PER_BUCKET = 64


def fraud_flag_agreement(staged: DataFrame) -> DataFrame:
    """Compute the upstream fraud flag's confusion matrix, precision and recall per type."""
    is_false_negative = "isfraud = 1 AND isflaggedfraud = 0"
    counts = aliased_columns(
        caught="count_if(isfraud = 1 AND isflaggedfraud = 1)",
        missed=f"count_if({is_false_negative})",
        false_alarms="count_if(isfraud = 0 AND isflaggedfraud = 1)",
        clean_rows="count_if(isfraud = 0 AND isflaggedfraud = 0)",
        odd_rows="count_if(isfraud NOT IN (0, 1) OR isflaggedfraud NOT IN (0, 1))",
        missed_amount=sum_money("amount", where=is_false_negative),
    )
    rates = aliased_columns(
        flag_precision="try_divide(caught, caught + false_alarms)",
        flag_recall="try_divide(caught, caught + missed)",
    )
    return filter_valid_staged(staged).groupBy("type").agg(*counts).select("*", *rates)


def transfer_cash_out_matches(
    staged: DataFrame, window: int = WINDOW_STEPS
) -> DataFrame:
    """Match each cash-out to its account's latest same-amount incoming transfer within `window`."""
    return find_latest_matches(
        select_transfers_and_cash_outs(filter_valid_staged(staged)), window
    )


def transaction_velocity(staged: DataFrame, lookback: int = STEPS_PER_DAY) -> DataFrame:
    """Count and sum what each row's origin sent and destination received over the lookback window.

    Window functions run on totals pre-aggregated by account and step, never on individual rows,
    and the results are joined back.
    """
    if lookback < 1:
        raise ValueError(f"the lookback must be at least one step, not {lookback}")
    rows = filter_valid_staged(staged).select(
        "id", "step", "amount", "nameorig", "namedest"
    )
    result, metric_exprs = rows, {}
    for side, account_column in (("orig", "nameorig"), ("dest", "namedest")):
        lookback_totals = _compute_lookback_totals(
            rows, account_column, lookback
        ).withColumnRenamed("recent", side)
        result = SkewedKey(rows, [account_column, "step"], spread_by="id").join(
            result, lookback_totals, "left"
        )
        metric_exprs[f"{side}_rows"] = f"coalesce({side}.row_count, 0)"
        metric_exprs[f"{side}_amount"] = f"coalesce({side}.total, 0)"
    return result.select("id", *aliased_columns(**metric_exprs))


def _compute_lookback_totals(
    rows: DataFrame, account_column: str, lookback: int
) -> DataFrame:
    """Return the `recent` row count and amount per account and step, omitting empty windows."""
    bucket_size = lookback * LOOKBACKS_PER_BUCKET
    # Replicate the last steps of each bucket into the next one, whose lookback windows need them.
    buckets_sql = f"sequence(step DIV {bucket_size}, (bigint(step) + {lookback}) DIV {bucket_size})"
    window_sql = f"""OVER (
        PARTITION BY {account_column}, stretch ORDER BY step
        RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING
    )"""
    totals_sql = f"struct(sum(row_count) {window_sql} AS row_count, sum(total) {window_sql} AS total)"
    return (
        rows.groupBy(account_column, "step")
        .agg(*aliased_columns(row_count="count(*)", total=sum_money("amount")))
        .selectExpr("*", f"explode({buckets_sql}) AS stretch")
        .selectExpr(account_column, "step", "stretch", f"{totals_sql} AS recent")
        .filter(f"stretch = step DIV {bucket_size} AND recent.row_count > 0")
        .drop("stretch")
    )
