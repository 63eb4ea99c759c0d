"""Derived columns added to transactions when they are published."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from txnflow.functions.transactions import (
    AMOUNT_BOUNDARIES,
    AMOUNT_LABELS,
    STEPS_PER_DAY,
    bucketize_amount,
    step_to_day,
    step_to_hour,
)
from txnflow.operators.validate import valid_transactions


def balance_changes(rows: DataFrame) -> DataFrame:
    """Add the change in reported balance for the origin and destination accounts."""
    return rows.selectExpr(
        "*",
        "newbalanceorig - oldbalanceorg AS balance_change_orig",
        "newbalancedest - oldbalancedest AS balance_change_dest",
    )


def step_calendar(rows: DataFrame, period: int = STEPS_PER_DAY) -> DataFrame:
    """Add the transaction hour and day, derived from `step`."""
    return rows.selectExpr(
        "*",
        f"{step_to_hour(period=period)} AS transaction_hour",
        f"{step_to_day(period=period)} AS transaction_day",
    )


def amount_category(
    rows: DataFrame,
    edges: Sequence[int | Decimal] = AMOUNT_BOUNDARIES,
    labels: Sequence[str] = AMOUNT_LABELS,
) -> DataFrame:
    """Add `amount_category` by bucketing the amount."""
    return rows.selectExpr(
        "*", f"{bucketize_amount('amount', edges, labels)} AS amount_category"
    )


def validate_and_enrich(staged: DataFrame) -> DataFrame:
    """Keep valid rows and add all derived columns. Stateless, so it suits batch and streaming."""
    return (
        staged.transform(valid_transactions)
        .transform(balance_changes)
        .transform(step_calendar)
        .transform(amount_category)
    )
