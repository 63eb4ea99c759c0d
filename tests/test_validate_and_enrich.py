"""Tests for transaction validation rules and enrichment columns."""

from decimal import Decimal

import pytest

from tests.support.rows import staged_at_steps, staged, values
from txnflow.functions.transactions import bucketize_amount, day_range_predicate
from txnflow.operators.enrich import amount_category, validate_and_enrich, step_calendar
from txnflow.operators.validate import (
    invalid_transactions,
    valid_transactions,
    validation_rules,
)
from txnflow.schemas import ENRICHED_SCHEMA

VALID_CASES = [
    {"amount": "0.01"},
    {"step": 0},
    {"nameorig": "\t", "namedest": "\u00a0"},
    {"nameorig": "nan"},
    {"oldbalanceorg": "-5", "isfraud": 7, "batch_id": None, "loaded_at": None},
]
INVALID_CASES = [
    *({"amount": amount} for amount in (0, -5, None)),
    *({"step": step} for step in (-1, None)),
    *({"type": txn_type} for txn_type in ("payment", "CASH-IN", "DEBIT ", None)),
    *({"nameorig": name} for name in ("", "  ", None)),
    {"newbalancedest": None},
    {"amount": 0, "type": "", "namedest": " "},
]


def test_each_row_is_valid_or_rejected_with_all_reasons(spark):
    df = staged(spark, *VALID_CASES, *INVALID_CASES)
    assert values(valid_transactions(df), "id") == list(range(1, len(VALID_CASES) + 1))
    assert values(invalid_transactions(df), "reasons", by="id") == list(
        map(",".join, INVALID_CASES)
    )


def test_valid_transaction_types_are_configurable(spark):
    df = staged(spark, {"type": "REFUND"}, {"type": "PAYMENT"})
    assert values(valid_transactions(df, validation_rules(["REFUND"])), "id") == [1]


def test_enriched_rows_have_declared_schema_and_exact_balance_changes(spark):
    max_balance = Decimal("9999999999999999.99")
    balances = {
        "newbalanceorig": "40.25",
        "oldbalancedest": -max_balance,
        "newbalancedest": max_balance,
    }
    enriched_df = validate_and_enrich(staged(spark, {"nameorig": " C1 ", **balances}))
    assert enriched_df.schema.toNullable() == ENRICHED_SCHEMA.toNullable()
    assert values(
        enriched_df, "nameorig", "balance_change_orig", "balance_change_dest"
    ) == [(" C1 ", Decimal("-59.75"), 2 * max_balance)]


def test_step_24_is_hour_0_of_day_1(spark):
    df = step_calendar(staged_at_steps(spark, 0, 23, 24, 25, 743))
    day_hour_pairs = values(df, "transaction_day", "transaction_hour")
    assert day_hour_pairs == [(0, 0), (0, 23), (1, 0), (1, 1), (30, 23)]


def test_amount_on_boundary_falls_in_higher_bucket(spark):
    amounts = ("999.99", "1000", "9999.99", "10000", "199999.99", "200000")
    df = staged(spark, *({"amount": amount} for amount in amounts))
    default_buckets = values(amount_category(df), "amount_category", by="id")
    assert default_buckets == ["Small", "Medium", "Medium", "Large", "Large", "Massive"]
    custom_buckets = values(
        amount_category(df, [10000], ["low", "high"]), "amount_category", by="id"
    )
    assert custom_buckets == ["low"] * 3 + ["high"] * 3


@pytest.mark.parametrize("edges, labels", [([1], "a"), ([2, 1], "abc"), ([], "a")])
def test_bucketize_amount_rejects_invalid_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        bucketize_amount("amount", edges, labels)


def test_day_range_predicate_covers_days_and_margin(spark):
    def get_matching_steps(days, margin):
        return set(
            values(
                spark.range(-50, 3000)
                .toDF("step")
                .filter(day_range_predicate(days, margin)),
                "step",
            )
        )

    assert get_matching_steps([], 0) == set()
    assert get_matching_steps([5, 0, 1], 2) == {*range(-2, 50), *range(118, 146)}
    sparse_days = range(0, 100, 2)
    assert get_matching_steps(sparse_days, 0) >= {
        day * 24 + hour for day in sparse_days for hour in range(24)
    }
