"""Streaming aggregations upserted into tables with one current row per key.

Spark keeps the running aggregates in state and emits the rows updated by each micro-batch. These
are full values rather than deltas, so replaying a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import sum_money, aliased_columns
from txnflow.operators.ledger import run_ledger
from txnflow.operators.legs import LEG_SORT_KEY, explode_account_legs
from txnflow.operators.validate import filter_valid_staged
from txnflow.sources.parquet import KeyedTable
from txnflow.streaming.runner import run_foreach_batch


def keep_step_totals(staged: DataFrame, totals: KeyedTable, checkpoint: str) -> None:
    """Upsert the row count, total amount and flagged row count per `step` and `type`.

    A late-arriving row updates the totals of the step it belongs to.
    """
    agg_exprs = aliased_columns(
        row_count="count(*)",
        total_amount=sum_money("amount"),
        flagged_rows="count_if(isflaggedfraud = 1)",
    )
    _upsert_aggregates(
        filter_valid_staged(staged).groupBy("step", "type").agg(*agg_exprs),
        totals,
        checkpoint,
    )


def keep_account_balances(
    staged: DataFrame, balances: KeyedTable, checkpoint: str
) -> None:
    """Upsert the latest reported balance for each `account`.

    A late-arriving leg is counted but never overwrites a more recent balance.
    """
    legs_df = explode_account_legs(filter_valid_staged(staged)).select(
        "*", *aliased_columns(place=LEG_SORT_KEY)
    )
    agg_exprs = aliased_columns(
        balance="max_by(new_balance, place)",
        last_step="max(step)",
        last_id="max_by(id, place)",
        leg_count="count(*)",
    )
    _upsert_aggregates(legs_df.groupBy("account").agg(*agg_exprs), balances, checkpoint)


def upsert_job_status(
    events_df: DataFrame, history_table: KeyedTable, checkpoint: str
) -> None:
    """Upsert one record per job `id`, tolerating late, duplicate and out-of-order status events."""
    _upsert_aggregates(run_ledger(events_df), history_table, checkpoint)


def _upsert_aggregates(
    aggregates_df: DataFrame, table: KeyedTable, checkpoint: str
) -> None:
    run_foreach_batch(
        aggregates_df, lambda updates_df, _: table.upsert(updates_df), checkpoint
    )
