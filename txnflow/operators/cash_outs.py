"""Match transfers to subsequent cash-outs of the same amount, a common account-draining pattern."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.scaling.joins import join_many_to_many, lookup

# Maximum number of steps between a transfer and a matching cash-out.
WINDOW_STEPS = 24

_JOIN_KEYS = ("amount", "account", "period")


def select_transfers_and_cash_outs(transactions: DataFrame) -> DataFrame:
    """Select transfers and cash-outs, with `account` set to the receiving or withdrawing account."""
    return transactions.filter("type IN ('TRANSFER', 'CASH_OUT')").selectExpr(
        "id",
        "step",
        "type",
        "amount",
        "nameorig",
        "IF(type = 'TRANSFER', namedest, nameorig) AS account",
    )


def find_matching_pairs(
    transfers: DataFrame, cash_outs: DataFrame, window: int = WINDOW_STEPS
) -> DataFrame:
    """Pair each transfer with every matching cash-out at most `window` steps later."""
    pairs = join_many_to_many(
        _bucket_cash_outs(cash_outs, window),
        _bucket_transfers(transfers, window),
        _JOIN_KEYS,
        spread_by=("cash_out_id", "transfer_id"),
    )
    return _filter_within_window(pairs, window).select(
        "transfer_id", "cash_out_id", "account", "amount", "steps_between"
    )


def find_latest_matches(
    transactions: DataFrame, window: int = WINDOW_STEPS
) -> DataFrame:
    """Pair each cash-out with its latest matching transfer, ordered by step and then id.

    Only the last transfer in each step is a candidate, which limits the join fan-out per cash-out
    to two windows of steps.
    """
    candidates = (
        transactions.groupBy("amount", "account", "step", "type")
        .agg(*aliased_columns(last="max(struct(id, nameorig))"))
        .selectExpr("* EXCEPT (last)", "last.*")
    )
    pairs = lookup(
        _bucket_cash_outs(transactions, window),
        _bucket_transfers(candidates, window),
        _JOIN_KEYS,
        "cash_out_id",
    )
    nearest_sql = "min(struct(steps_between, transfer_id, source_account))"
    return (
        _filter_within_window(pairs, window)
        .groupBy("cash_out_id", "account", "amount")
        .agg(*aliased_columns(nearest=nearest_sql))
        .selectExpr(
            "cash_out_id",
            "nearest.transfer_id",
            "nearest.source_account",
            "account",
            "amount",
            "nearest.steps_between",
        )
    )


def _bucket_transfers(transactions: DataFrame, window: int) -> DataFrame:
    """Explode each transfer into the two `window`-step buckets that can contain its cash-outs."""
    period = _period_sql(window)
    return transactions.filter("type = 'TRANSFER'").selectExpr(
        "account",
        "amount",
        f"explode(array({period}, {period} + 1)) AS period",
        "id AS transfer_id",
        "step AS transfer_step",
        "nameorig AS source_account",
    )


def _bucket_cash_outs(transactions: DataFrame, window: int) -> DataFrame:
    """Assign each cash-out to its `window`-step bucket."""
    return transactions.filter("type = 'CASH_OUT'").selectExpr(
        "account",
        "amount",
        f"{_period_sql(window)} AS period",
        "id AS cash_out_id",
        "step",
    )


def _period_sql(window: int) -> str:
    return f"step DIV {max(window, 1)}"


def _filter_within_window(pairs: DataFrame, window: int) -> DataFrame:
    with_step_diff = pairs.selectExpr("*", "step - transfer_step AS steps_between")
    return with_step_diff.filter(f"steps_between BETWEEN 0 AND {window}")
