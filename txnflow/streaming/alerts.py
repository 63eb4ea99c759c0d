"""Streaming alerts for transfers whose recipient cashes out the same amount."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from txnflow.functions.expressions import text
from txnflow.operators.cash_outs import (
    WINDOW_STEPS,
    find_matching_pairs,
    select_transfers_and_cash_outs,
)
from txnflow.operators.validate import filter_valid_staged
from txnflow.schemas import MONEY_TYPE
from txnflow.sources.parquet import AtomicTable
from txnflow.sources.scratch import ScratchDir
from txnflow.streaming.pruning import (
    build_step_range_predicate,
    prefilter_by_batch_keys,
)
from txnflow.streaming.runner import run_foreach_batch

_SEEN_ROWS_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("step", "integer")
    .add("type", "string")
    .add("amount", MONEY_TYPE)
    .add("nameorig", "string")
    .add("account", "string")
    .add("batch", "string")
)


def alert_on_cash_outs(
    staged: DataFrame, alerts: AtomicTable, checkpoint: str, window: int = WINDOW_STEPS
) -> None:
    """Append each transfer/cash-out pair exactly once, in the micro-batch that completes it.

    Either row can arrive arbitrarily late, so the full history must be retained. It is stored in a
    Parquet table under the checkpoint rather than in stream-stream join state, where skewed keys
    could not be split. Before the join, the history is pruned to the batch's accounts, amounts and
    nearby steps.
    """
    history_table = AtomicTable(
        alerts.spark, f"{checkpoint}/movements", _SEEN_ROWS_SCHEMA
    )

    def append_alerts(batch_df: DataFrame, batch_label: str) -> None:
        labelled_df = batch_df.selectExpr("*", f"{text(batch_label)} AS batch")
        history_table.append_once(labelled_df.sortWithinPartitions("step"), batch_label)
        new_df = history_table.read_labelled(batch_label)
        with ScratchDir(alerts.spark) as scratch:
            in_range_df = history_table.read().filter(
                build_step_range_predicate(new_df, window)
            )
            candidates_df = prefilter_by_batch_keys(
                in_range_df, new_df, ["account", "amount"], scratch
            )
            prior_df = candidates_df.filter(f"batch <> {text(batch_label)}")
            pairs_df = find_matching_pairs(new_df, candidates_df, window).union(
                find_matching_pairs(prior_df, new_df, window)
            )
            alerts.append_once(pairs_df, batch_label)

    run_foreach_batch(
        select_transfers_and_cash_outs(filter_valid_staged(staged)),
        append_alerts,
        checkpoint,
    )
