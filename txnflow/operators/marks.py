"""Incremental reads by high-water mark, and simulation of loads using a watermark on `step`."""

from pyspark.sql import DataFrame

from txnflow.functions.cursors import Cursor, cursor_range_predicate
from txnflow.functions.expressions import aliased_columns
from txnflow.scaling.joins import lookup
from txnflow.scaling.running import row_number, running_max, with_running_aggregates
from txnflow.sources.scratch import materialize, materialize_unless_small


def incremental_scan(
    rows: DataFrame, column: str, watermark: Cursor | None, up_to: Cursor | None = None
) -> DataFrame:
    """Return rows with `watermark < column <= up_to`. Without a watermark, nulls are included."""
    return rows.filter(cursor_range_predicate(column, watermark, up_to))


def get_mark_state(mark_log: DataFrame) -> DataFrame:
    """Return each watermark's latest record, regardless of its value, and its record count."""
    fields = ("entity", "expression", "type", "value", "description")
    latest_sql = f"max(struct(modified_time, mark_id, {', '.join(fields)}))"
    return (
        mark_log.groupBy("name")
        .agg(*aliased_columns(newest=latest_sql, record_count="count(*)"))
        .selectExpr(
            "name",
            *(f"newest.{field}" for field in (*fields, "modified_time")),
            "record_count",
        )
    )


def replay_step_marks(staged: DataFrame, spread_by: str = "id") -> DataFrame:
    """Simulate an incremental load on `step` after every delivery and add each row's outcome.

    A delivery is the set of rows sharing a `loaded_at`, with nulls ordered first. Adds the
    delivery's `run_no`, `mark_before` and `mark_after`, and the row's `was_read`. Invalid rows also
    advance the watermark, and a row at or below the watermark is never read. `spread_by`
    distinguishes rows within a delivery, so that a large delivery can be split across partitions.
    """
    # Wrap the join key in a struct to make the join null-safe.
    keyed = staged.selectExpr("*", "struct(loaded_at) AS delivery")
    runs = with_running_aggregates(
        materialize(
            staged.groupBy("loaded_at").agg(*aliased_columns(top_step="max(step)"))
        ),
        group_by=[],
        order_by=["loaded_at"],
        run_no=row_number(),
        mark_before=running_max("top_step", inclusive=False),
        mark_after=running_max("top_step"),
    ).selectExpr("struct(loaded_at) AS delivery", "run_no", "mark_before", "mark_after")
    return lookup(
        keyed, materialize_unless_small(runs), ["delivery"], spread_by
    ).selectExpr(
        "* EXCEPT (delivery)", "mark_before IS NULL OR step > mark_before AS was_read"
    )
