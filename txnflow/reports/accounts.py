"""Account-level ledger reports. Only valid rows are included, and account names match exactly."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import sum_money, aliased_columns
from txnflow.functions.transactions import step_to_day
from txnflow.operators.legs import LEG_ORDER, LEG_SORT_KEY, explode_account_legs
from txnflow.operators.validate import filter_valid_staged
from txnflow.scaling.running import (
    previous_row,
    row_number,
    running_sum,
    with_running_aggregates,
)


def account_summary(staged: DataFrame) -> DataFrame:
    """Summarize each account's activity as origin and as destination.

    A distinct count in the same aggregation would shuffle every total once per counterparty.
    Instead, each leg counts its counterparty, and a second, narrower scan subtracts the duplicates.
    """
    aggregates = aliased_columns(
        orig_rows="count_if(NOT is_dest)",
        orig_amount=sum_money("amount", where="NOT is_dest"),
        dest_rows="count_if(is_dest)",
        dest_amount=sum_money("amount", where="is_dest"),
        balance_change=sum_money("new_balance - old_balance"),
        counterparties="coalesce(sum(contacts), 0)",
        first_step="min(step)",
        last_step="max(step)",
    )
    legs = _get_valid_legs(staged).selectExpr(
        "*", "IF(account = counterparty, 0, 1) AS contacts"
    )
    corrected = legs.unionByName(
        _compute_duplicate_contact_corrections(legs), allowMissingColumns=True
    )
    return corrected.groupBy("account").agg(*aggregates)


def account_statements(staged: DataFrame) -> DataFrame:
    """Return each account's ledger entries with a sequence number and a running net total."""
    entries = with_running_aggregates(
        _get_valid_legs(staged),
        ["account"],
        LEG_ORDER,
        entry_no=row_number(),
        running_net=running_sum("signed_amount"),
    )
    return entries.selectExpr(
        "account",
        "entry_no",
        "id",
        "side",
        "step",
        "signed_amount",
        "CAST(running_net AS DECIMAL(38,2)) AS running_net",
        "new_balance AS reported_balance",
    )


def account_daily_balances(staged: DataFrame) -> DataFrame:
    """Return the opening, closing and lowest reported balance per account and active day."""
    aggregates = aliased_columns(
        leg_count="count(*)",
        opening_balance="min_by(old_balance, place)",
        closing_balance="max_by(new_balance, place)",
        lowest_balance="min(least(old_balance, new_balance))",
    )
    legs = _get_valid_legs(staged).select(
        "*", *aliased_columns(transaction_day=step_to_day(), place=LEG_SORT_KEY)
    )
    return legs.groupBy("account", "transaction_day").agg(*aggregates)


def balance_continuity_breaks(staged: DataFrame) -> DataFrame:
    """Find legs whose old balance differs from the new balance of the account's previous leg."""
    legs = with_running_aggregates(
        _get_valid_legs(staged),
        ["account"],
        LEG_ORDER,
        before=previous_row("id", "new_balance"),
    )
    return legs.filter("old_balance <> before.new_balance").selectExpr(
        "id",
        "side",
        "account",
        "step",
        "before.id AS previous_id",
        "before.new_balance AS previous_balance",
        "old_balance",
        "old_balance - before.new_balance AS gap",
    )


def balance_mismatches(staged: DataFrame) -> DataFrame:
    """Find legs whose balance change differs from the signed amount.

    Legs where both balances are zero are treated as unreported and skipped.
    """
    return (
        _get_valid_legs(staged)
        .filter("old_balance <> 0 OR new_balance <> 0")
        .selectExpr(
            "id",
            "side",
            "account",
            "signed_amount AS expected_change",
            "new_balance - old_balance AS balance_change",
            "new_balance - old_balance - signed_amount AS discrepancy",
        )
        .filter("balance_change <> expected_change")
    )


def _compute_duplicate_contact_corrections(legs: DataFrame) -> DataFrame:
    """Return negative `contacts` for both accounts of a repeated pair, so the pair counts once."""
    pairs = (
        legs.filter("account < counterparty").groupBy("account", "counterparty").count()
    )
    # Rebalance so that no task holds both the pair counts and the account totals at the same time.
    repeated_pairs = pairs.filter("count > 1").hint("rebalance")
    return repeated_pairs.selectExpr(
        "explode(array(account, counterparty)) AS account", "1 - count AS contacts"
    )


def _get_valid_legs(staged: DataFrame) -> DataFrame:
    return explode_account_legs(filter_valid_staged(staged))
