"""Incrementally maintained daily totals."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import sum_money, aliased_columns
from txnflow.functions.transactions import step_to_day
from txnflow.operators.validate import filter_valid_staged
from txnflow.sources.parquet import KeyedTable

DAILY_TOTALS_KEY = ("transaction_day", "type")


def daily_totals(staged: DataFrame) -> DataFrame:
    """Aggregate valid rows by day and type: count, total/min/max amount and confirmed fraud count."""
    return (
        filter_valid_staged(staged)
        .groupBy(*aliased_columns(transaction_day=step_to_day()), "type")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                total_amount=sum_money("amount"),
                min_amount="min(amount)",
                max_amount="max(amount)",
                fraud_rows="count_if(isfraud = 1)",
            )
        )
    )


def merge_daily_totals(
    increment: DataFrame, increment_no: int, totals: KeyedTable
) -> None:
    """Merge an increment of staged rows into the totals. Late rows update their transaction day.

    Increments must be merged in ascending `increment_no` order. Each stored row records the last
    increment applied to it, so retrying a merge after an interruption is idempotent.
    """
    key_columns = list(DAILY_TOTALS_KEY)
    increment_totals = daily_totals(increment).selectExpr(
        "*", f"{increment_no:d}L AS last_increment"
    )
    if not totals.exists():
        totals.replace(increment_totals)
        return
    stored = totals.read().selectExpr(*key_columns, "struct(*) AS stored")
    pending = increment_totals.join(stored, key_columns, "left").filter(
        "stored IS NULL OR stored.last_increment < last_increment"
    )
    merged_columns = aliased_columns(
        row_count="row_count + coalesce(stored.row_count, 0)",
        total_amount="total_amount + coalesce(stored.total_amount, 0)",
        min_amount="least(min_amount, stored.min_amount)",
        max_amount="greatest(max_amount, stored.max_amount)",
        fraud_rows="fraud_rows + coalesce(stored.fraud_rows, 0)",
    )
    totals.upsert(pending.select(*key_columns, *merged_columns, "last_increment"))
