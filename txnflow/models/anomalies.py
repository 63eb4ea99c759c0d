"""Unsupervised anomaly scoring for transactions."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.functions.transactions import step_to_hour
from txnflow.operators.validate import filter_valid_staged
from txnflow.scaling.joins import lookup

# Weight of the global prior, as a number of pseudo-observations in each account's history.
PRIOR_ROWS = 5

# Variance floor for log amounts, so that a one-cent deviation from a fixed fee is not an outlier.
MIN_VARIANCE = 0.01


def transaction_anomaly_scores(staged_df: DataFrame) -> DataFrame:
    """Return each valid row's non-negative `score`, its three components and the largest as `reason`.

    Each component is a surprisal in nats: of the amount, given the sender's other rows of that
    type; of the type, given the sender's other rows; and of the hour, given the type's hourly
    distribution. Account statistics are leave-one-out, and short histories shrink toward the prior.
    """
    transactions = filter_valid_staged(staged_df).selectExpr(
        "id",
        "nameorig AS account",
        "type",
        f"{step_to_hour()} AS hour",
        "ln(amount) AS size",
    )
    account_stats = (
        transactions.groupBy("account", "type")
        .agg(
            *aliased_columns(
                own_rows="count(*)", own_sum="sum(size)", own_squares="sum(size * size)"
            )
        )
        .selectExpr("*", "sum(own_rows) OVER (PARTITION BY account) AS account_rows")
    )
    # Small enough to broadcast: one row per type and hour of day.
    baseline_stats = _compute_baseline_stats(transactions).hint("broadcast")
    smoothed_count = f"(own_rows - 1 + {PRIOR_ROWS})"
    mean = f"((own_sum - size + {PRIOR_ROWS} * type_mean) / {smoothed_count})"
    mean_square = f"(own_squares - size * size + {PRIOR_ROWS} * type_mean_square) / {smoothed_count}"
    variance = f"greatest({mean_square} - pow({mean}, 2), {MIN_VARIANCE})"
    inverse_type_probability = f"(account_rows - 1 + {PRIOR_ROWS}) / (own_rows - 1 + {PRIOR_ROWS} * type_share)"
    components = {
        "amount_surprise": f"pow(size - {mean}, 2) / {variance} / 2",
        "type_surprise": f"ln({inverse_type_probability})",
        "hour_surprise": "ln(hour_odds)",
    }
    reason = f"""CASE greatest({", ".join(components)})
        WHEN amount_surprise THEN 'amount' WHEN type_surprise THEN 'type' ELSE 'hour'
    END"""
    return (
        lookup(transactions, account_stats, ["account", "type"], spread_by="id")
        .join(baseline_stats, ["type", "hour"])
        .select("id", "account", "type", *aliased_columns(**components))
        .select("*", *aliased_columns(score=" + ".join(components), reason=reason))
    )


def _compute_baseline_stats(transactions: DataFrame) -> DataFrame:
    type_window = "OVER (PARTITION BY type)"
    return (
        transactions.groupBy("type", "hour")
        .agg(
            *aliased_columns(
                n="count(*)", total="sum(size)", squares="sum(size * size)"
            )
        )
        .selectExpr(
            "type",
            "hour",
            f"sum(n) {type_window} / sum(n) OVER () AS type_share",
            f"sum(total) {type_window} / sum(n) {type_window} AS type_mean",
            f"sum(squares) {type_window} / sum(n) {type_window} AS type_mean_square",
            f"max(n) {type_window} / n AS hour_odds",
        )
    )
