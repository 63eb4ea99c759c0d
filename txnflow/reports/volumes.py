"""Volume, amount and fraud metrics by type, amount category, hour and day, for valid rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnflow.functions.expressions import sum_money, aliased_columns
from txnflow.functions.transactions import (
    STEPS_PER_DAY,
    bucketize_amount,
    step_to_day,
    step_to_hour,
)
from txnflow.operators.validate import filter_valid_staged
from txnflow.scaling.running import previous_row, running_sum, with_running_aggregates
from txnflow.sources.scratch import materialize, materialize_unless_small

DEFAULT_PERCENTILES = (25, 50, 75, 95, 99)

# Log-scale bins about 0.4% wide; the full range of the money type needs fewer than 11,000 bins.
_AMOUNT_BIN = "floor(ln(amount) * 256)"


def type_category_totals(staged_df: DataFrame) -> DataFrame:
    """Aggregate by type and amount category, with subtotals and a grand total labelled 'ALL'."""
    metrics = {
        "row_count": "count(*)",
        "total_amount": sum_money("amount"),
        "fraud_rows": "count_if(isfraud = 1)",
        "fraud_amount": sum_money("amount", where="isfraud = 1"),
    }
    by_type_category = filter_valid_staged(staged_df).groupBy(
        "type", *aliased_columns(amount_category=bucketize_amount())
    )
    # A placeholder row without metrics guarantees a grand total even when the input is empty.
    placeholder_df = staged_df.sparkSession.sql(
        "SELECT 'ALL' AS type, 'ALL' AS amount_category"
    )
    return (
        by_type_category.agg(*aliased_columns(**metrics))
        .selectExpr(
            "explode(array(type, 'ALL')) AS type",
            "explode(array(amount_category, 'ALL')) AS amount_category",
            *metrics,
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("type", "amount_category")
        .agg(
            *aliased_columns(**{name: f"coalesce(sum({name}), 0)" for name in metrics})
        )
    )


def hourly_profile(staged_df: DataFrame) -> DataFrame:
    """Aggregate volume, amount, senders and fraud by hour of the day, including empty hours."""
    metrics = {
        "row_count": "count(*)",
        "total_amount": sum_money("amount"),
        "senders": "count(DISTINCT nameorig)",
        "fraud_rows": "count_if(isfraud = 1)",
    }
    # At most one row per hour of the day, so it is safe to broadcast.
    hourly_totals_df = (
        filter_valid_staged(staged_df)
        .groupBy(*aliased_columns(transaction_hour=step_to_hour()))
        .agg(*aliased_columns(**metrics))
    )
    all_hours_df = staged_df.sparkSession.sql(
        f"SELECT explode(sequence(0, {STEPS_PER_DAY - 1})) AS transaction_hour"
    )
    return all_hours_df.join(
        hourly_totals_df.hint("broadcast"), "transaction_hour", "left"
    ).selectExpr(
        "transaction_hour",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
        "fraud_rows / row_count AS fraud_share",
    )


def step_gaps(staged_df: DataFrame) -> DataFrame:
    """Find ranges of steps with no valid rows, between the first and last populated step."""
    steps_df = materialize_unless_small(
        filter_valid_staged(staged_df).select("step").distinct()
    )
    return (
        with_running_aggregates(steps_df, [], ["step"], before=previous_row("step"))
        .filter("step - before.step > 1")
        .selectExpr(
            "before.step + 1 AS first_step",
            "step - 1 AS last_step",
            "bigint(step - before.step - 1) AS missing_steps",
        )
    )


def amount_percentiles(
    staged_df: DataFrame, percents: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank amount percentiles per type, without sorting the whole table.

    The first pass builds a histogram and locates the bin containing each percentile. The second
    pass sorts only the distinct amounts in those bins.
    """
    amounts_df = filter_valid_staged(staged_df).selectExpr(
        "type", "amount", f"{_AMOUNT_BIN} AS bin"
    )
    # One row per type and percentile.
    target_bins_df = materialize(
        amounts_df.groupBy("type", "bin")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY type ORDER BY bin) - count AS rows_below",
            "sum(count) OVER (PARTITION BY type) AS row_count",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, percents))})) AS percent")
        .selectExpr(
            "*", "(row_count * percent + 99) DIV 100 - rows_below AS place_in_bin"
        )
        .filter("place_in_bin BETWEEN 1 AND count")
        .drop("count")
    )
    candidates_df = (
        amounts_df.join(target_bins_df, ["type", "bin"], "left_semi")
        .groupBy(*amounts_df.columns)
        .count()
    )
    percentile_exprs = {
        f"p{p}": f"min(amount) FILTER (WHERE percent = {p})" for p in percents
    }
    return (
        with_running_aggregates(
            materialize_unless_small(candidates_df),
            ["type", "bin"],
            ["amount"],
            last_place=running_sum("count"),
        )
        .join(target_bins_df, ["type", "bin"])
        .filter("last_place >= place_in_bin")
        .groupBy("type", "row_count")
        .agg(*aliased_columns(**percentile_exprs))
    )


def top_receivers_per_day(staged_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top destination accounts by amount, with their share of the daily total."""
    transactions_df = filter_valid_staged(staged_df).selectExpr(
        "*", f"{step_to_day()} AS transaction_day"
    )
    receivers_df = transactions_df.groupBy("transaction_day", "namedest").agg(
        *aliased_columns(row_count="count(*)", total_amount=sum_money("amount"))
    )
    # Spark applies the top-N limit in each task before the shuffle, so no task sees a whole day.
    rank_expr = "row_number() OVER (PARTITION BY transaction_day ORDER BY total_amount DESC, namedest)"
    top_receivers_df = receivers_df.selectExpr("*", f"{rank_expr} AS list_no").filter(
        f"list_no <= {top_n:d}"
    )
    daily_totals_df = transactions_df.groupBy("transaction_day").agg(
        *aliased_columns(day_total=sum_money("amount"))
    )
    return top_receivers_df.join(daily_totals_df, "transaction_day").selectExpr(
        "transaction_day",
        "list_no",
        "namedest",
        "row_count",
        "total_amount",
        "double(total_amount) / double(day_total) AS day_share",
    )
