"""Incremental load audits: rows loaded, rows missed and the pending backlog."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from txnflow.functions.cursors import INTEGER_WATERMARK, integer_cursor_expr
from txnflow.functions.expressions import sum_money, aliased_columns, text
from txnflow.functions.transactions import step_to_day
from txnflow.operators.marks import get_mark_state, replay_step_marks
from txnflow.operators.validate import IS_VALID_STAGED, filter_valid_staged
from txnflow.scaling.running import previous_row, running_sum, with_running_aggregates
from txnflow.sources.scratch import materialize

# Ids are counted in buckets of 2 ** ID_BUCKET_BITS, unless the bucket contains a watermark.
ID_BUCKET_BITS = 12


def count_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each named table."""
    count_dfs = (
        df.selectExpr(f"{text(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(lambda left, right: left.union(right), count_dfs)


def expected_table_counts(staged_df: DataFrame) -> DataFrame:
    """Return the expected `count_tables` result after a snapshot and per-delivery `step` loads."""
    agg_exprs = aliased_columns(
        all_rows="count(*)", valid_rows=f"count_if({IS_VALID_STAGED})"
    )
    step_counts_df = materialize(staged_df.groupBy("loaded_at", "step").agg(*agg_exprs))
    counts_expr = """stack(3,
        'staged', coalesce(sum(all_rows), 0),
        'snapshot', coalesce(sum(valid_rows), 0),
        'incremental', coalesce(sum(valid_rows) FILTER (WHERE was_read), 0)
    ) AS (table_name, row_count)"""
    return replay_step_marks(step_counts_df, spread_by="step").selectExpr(counts_expr)


def incremental_run_replay(staged_df: DataFrame) -> DataFrame:
    """Simulate an incremental load on `step` after each delivery.

    Returns each run's watermarks and the number of rows it reads, writes and misses.
    """
    agg_exprs = aliased_columns(
        rows_read="count_if(was_read)",
        rows_written=f"count_if({IS_VALID_STAGED} AND was_read)",
        rows_missed=f"count_if({IS_VALID_STAGED} AND NOT was_read)",
    )
    by_run = replay_step_marks(staged_df).groupBy(
        "run_no", "loaded_at", "mark_before", "mark_after"
    )
    return by_run.agg(*agg_exprs)


def snapshot_increment_reconciliation(staged_df: DataFrame) -> DataFrame:
    """Reconcile the snapshot with incremental loads on `step`: missing rows and amount per day."""
    agg_exprs = aliased_columns(
        snapshot_rows="count(*)",
        incremental_rows="count_if(was_read)",
        missing_rows="count_if(NOT was_read)",
        missing_amount=sum_money("amount", where="NOT was_read"),
        first_missing_id="min(id) FILTER (WHERE NOT was_read)",
    )
    by_day = filter_valid_staged(replay_step_marks(staged_df)).groupBy(
        *aliased_columns(transaction_day=step_to_day())
    )
    return by_day.agg(*agg_exprs)


def mark_backlog(log_df: DataFrame, staged_df: DataFrame, entity: str) -> DataFrame:
    """Count the pending rows above each current `step` or `id` watermark of the table `entity`.

    Watermarks and row counts are sorted together in descending order, so a single running total
    gives the backlog for any number of watermarks.
    """
    watermarks_df = materialize(
        get_mark_state(log_df)
        .filter(f"entity = {text(entity)} AND expression IN ('step', 'id')")
        .selectExpr("name", "expression", f"{integer_cursor_expr('value')} AS position")
        .filter("position IS NOT NULL")
    )
    counts_df = _count_rows_by_position(staged_df, watermarks_df)
    cumulative_df = with_running_aggregates(
        materialize(watermarks_df.unionByName(counts_df, allowMissingColumns=True)),
        group_by=["expression"],
        order_by=["~position", "name IS NULL", "name"],
        pending_rows=running_sum("coalesce(all_rows, 0)"),
        pending_valid_rows=running_sum("coalesce(valid_rows, 0)"),
    )
    return cumulative_df.filter("name IS NOT NULL").selectExpr(
        "name",
        "expression",
        "position AS mark_value",
        "pending_rows",
        "pending_valid_rows",
    )


def mark_history_audit(log_df: DataFrame) -> DataFrame:
    """Summarize the advances, stalls, rewinds and largest jump of each integer watermark."""
    records_df = (
        log_df.filter(f"type = {text(INTEGER_WATERMARK)}")
        .selectExpr(
            "name",
            "modified_time",
            "mark_id",
            f"{integer_cursor_expr('value')} AS value",
        )
        .filter("value IS NOT NULL")
    )
    return (
        with_running_aggregates(
            records_df,
            ["name"],
            ["modified_time", "mark_id"],
            before=previous_row("value"),
        )
        .selectExpr("*", "value - before.value AS rise")
        .groupBy("name")
        .agg(
            *aliased_columns(
                record_count="count(*)",
                advances="count_if(rise > 0)",
                stalls="count_if(rise = 0)",
                rewinds="count_if(rise < 0)",
                largest_jump="max(rise) FILTER (WHERE rise > 0)",
                current_value="max_by(value, struct(modified_time, mark_id))",
                peak_value="max(value)",
            )
        )
    )


def _count_rows_by_position(
    staged_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Count rows per step and per id. Ids in a bucket without a watermark share one position."""
    watermark_buckets_df = (
        watermarks_df.filter("expression = 'id'")
        .selectExpr(
            f"shiftright(position, {ID_BUCKET_BITS}) AS id_run", "true AS holds_mark"
        )
        .distinct()
    )
    id_position_expr = f"IF(holds_mark, id, shiftleft(id_run, {ID_BUCKET_BITS}))"
    return (
        staged_df.selectExpr(
            "id",
            "step",
            f"{IS_VALID_STAGED} AS valid",
            f"shiftright(id, {ID_BUCKET_BITS}) AS id_run",
        )
        .join(watermark_buckets_df, "id_run", "left")
        .selectExpr(
            "valid",
            f"stack(2, 'step', bigint(step), 'id', {id_position_expr}) AS (expression, position)",
        )
        .groupBy("expression", "position")
        .agg(*aliased_columns(all_rows="count(*)", valid_rows="count_if(valid)"))
    )
