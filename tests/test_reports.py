"""Tests for report query plans and edge cases not covered by the reference SQL comparison."""

import re
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support.rows import (
    staged_at_steps,
    get_physical_plan,
    staged,
    make_transfer,
    values,
)
from txnflow.data_folder import read_staged
from txnflow.reports.accounts import account_summary
from txnflow.reports.batches import batch_mix_drift, batch_overlaps
from txnflow.reports.fraud import transaction_velocity, transfer_cash_out_matches
from txnflow.reports.volumes import (
    amount_percentiles,
    top_receivers_per_day,
    type_category_totals,
)
from txnflow.session import default_settings


def test_account_totals_are_never_grouped_by_counterparty(spark, odd_dir):
    plan = get_physical_plan(account_summary(read_staged(spark, odd_dir)))
    grouping_keys = re.findall(r"Aggregate\(keys=\[(.*?)\], functions=.*amount", plan)
    assert grouping_keys and all(
        re.fullmatch(r"account#\d+", key) for key in grouping_keys
    )
    assert "Broadcast" not in plan


def test_counts_distinct_counterparties_regardless_of_direction(spark):
    edges = ("ab", "ab", "ba", "ca", "ca", "aA", "aa", "aa", "dd")
    summary_df = account_summary(
        staged(spark, *(make_transfer(*edge) for edge in edges))
    )
    assert values(
        summary_df, "account", "orig_rows", "dest_rows", "counterparties"
    ) == [
        ("A", 0, 1, 1),
        ("a", 5, 5, 3),
        ("b", 1, 2, 1),
        ("c", 2, 0, 1),
        ("d", 1, 1, 0),
    ]


def test_account_summary_counts_duplicate_ids_and_skips_null_names_and_balances(spark):
    max_amount = Decimal("9999999999999999.99")
    df = staged(
        spark,
        make_transfer("a", "b", step=3, amount=max_amount, oldbalanceorg=None),
        make_transfer("a", None),
        make_transfer(None, "b"),
    )
    assert sorted(account_summary(df.union(df)).collect()) == [
        ("a", 2, 2 * max_amount, 0, 0, 0, 1, 3, 3),
        ("b", 0, 0, 2, 2 * max_amount, 20, 1, 3, 3),
    ]
    assert account_summary(staged(spark)).isEmpty()


def test_velocity_lookback_crosses_time_bucket_boundaries(spark):
    velocity_df = transaction_velocity(
        staged_at_steps(spark, *range(300), *range(300)), lookback=2
    )
    actual = values(velocity_df, "orig_rows", "dest_amount", by="id")
    assert actual == [(0, 0), (2, 20), *[(4, 40)] * 298] * 2


def test_cash_out_matches_latest_transfer_within_24_steps(spark):
    transfers = [
        make_transfer(name, "mule", step=step)
        for name, step in zip("abc", (20, 23, 23))
    ]
    cash_outs = [
        {"type": "CASH_OUT", "nameorig": "mule", "step": s} for s in (19, 20, 47, 48)
    ]
    matches_df = transfer_cash_out_matches(staged(spark, *transfers, *cash_outs))
    actual = values(matches_df, "cash_out_id", "source_account", "steps_between")
    assert actual == [(5, "a", 0), (6, "c", 24)]


def test_percentiles_distinguish_amounts_beyond_double_precision(spark):
    df = staged(
        spark, *({"amount": f"9999999999999999.{cents:02}"} for cents in range(100))
    )
    (row,) = amount_percentiles(df, percents=(1, 50, 100)).collect()
    assert [str(amount)[-2:] for amount in row[2:]] == ["00", "49", "99"]


def test_drift_includes_categories_missing_from_batch(spark):
    df = staged(
        spark, *[{"batch_id": None}] * 3, {"batch_id": "other", "type": "DEBIT"}
    )
    assert values(batch_mix_drift(df), "batch_id", "distance") == [
        (None, 0.25),
        ("other", 0.75),
    ]


@pytest.mark.parametrize("batches_per_part", [3, 100])
def test_overlaps_are_independent_of_batch_partitioning(
    splitting_spark, batches_per_part
):
    # Step 0 appears twice in every batch.
    steps_by_batch = {f"batch {n:02}": [0, *range(0, 40, n)] for n in range(2, 16)}
    rows = [
        {"batch_id": batch, "step": step}
        for batch in steps_by_batch
        for step in steps_by_batch[batch]
    ]
    overlaps_df = batch_overlaps(staged(splitting_spark, *rows), batches_per_part)
    step_sets = {batch: set(steps) for batch, steps in steps_by_batch.items()}
    assert sorted(overlaps_df.collect()) == [
        (a, b, len(step_sets[a] & step_sets[b]), len(step_sets[a]), len(step_sets[b]))
        for a, b in combinations(step_sets, 2)
    ]


def test_top_receivers_applies_partial_window_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(top_receivers_per_day(read_staged(spark, odd_dir)))
    assert "row_number(), 10, Partial" in plan


def test_report_prunes_columns_and_pushes_down_validation_filters(spark, odd_dir):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(type_category_totals(read_staged(spark, odd_dir)))
    assert "GreaterThan(amount,0.00)" in plan
    assert "balance" not in plan and "batch_id" not in plan
