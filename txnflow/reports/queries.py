"""Entry points that run each report against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from txnflow.data_folder import read_history, read_staged, read_table
from txnflow.reports import (
    accounts,
    batches,
    estimates,
    fraud,
    increments,
    jobs,
    volumes,
)


def rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per batch, largest first."""
    return batches.rows_by_batch(read_staged(spark, data_dir))


def validation_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, per batch."""
    return batches.validation_rule_counts(read_staged(spark, data_dir))


def batch_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each batch's type and amount category distribution is from the table's."""
    return batches.batch_mix_drift(read_staged(spark, data_dir))


def batch_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of batches that have transactions in common."""
    return batches.batch_overlaps(read_staged(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected row counts of the staged, snapshot and incremental tables."""
    return increments.expected_table_counts(read_staged(spark, data_dir))


def incremental_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, written and missed by an incremental load on `step` per delivery."""
    return increments.incremental_run_replay(read_staged(spark, data_dir))


def snapshot_increment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and amount missed by incremental loads on `step`, per day."""
    return increments.snapshot_increment_reconciliation(read_staged(spark, data_dir))


def mark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending staged rows above each consumer's watermark."""
    log_df = read_table(spark, data_dir, "mark_log")
    return increments.mark_backlog(
        log_df, read_staged(spark, data_dir), "staged_transactions"
    )


def mark_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stalls, rewinds and jumps of each integer watermark."""
    return increments.mark_history_audit(read_table(spark, data_dir, "mark_log"))


def type_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amount and fraud by type and amount category, with subtotals."""
    return volumes.type_category_totals(read_staged(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amount and fraud by hour of the day."""
    return volumes.hourly_profile(read_staged(spark, data_dir))


def step_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours with no valid transactions."""
    return volumes.step_gaps(read_staged(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per type."""
    return volumes.amount_percentiles(read_staged(spark, data_dir))


def top_receivers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten destination accounts by total amount."""
    return volumes.top_receivers_per_day(read_staged(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and receivers per day and trailing week."""
    return estimates.approx_active_accounts(read_staged(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail amount quantiles per day and type."""
    return estimates.approx_amount_quantiles(read_staged(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: destination accounts that receive a large share of all transactions."""
    return estimates.approx_heavy_receivers(read_staged(spark, data_dir))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity as origin and as destination."""
    return accounts.account_summary(read_staged(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's entries in order, with a running net total."""
    return accounts.account_statements(read_staged(spark, data_dir))


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening, closing and minimum balance per account and day."""
    return accounts.account_daily_balances(read_staged(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discontinuities in an account's balance between consecutive transactions."""
    return accounts.balance_continuity_breaks(read_staged(spark, data_dir))


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance changes that do not match the transaction amount."""
    return accounts.balance_mismatches(read_staged(spark, data_dir))


def fraud_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upstream fraud flag with confirmed fraud, per type."""
    return fraud.fraud_flag_agreement(read_staged(spark, data_dir))


def transfer_cash_out_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cash-outs to the preceding transfer into the same account."""
    return fraud.transfer_cash_out_matches(read_staged(spark, data_dir))


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 24-hour activity of each transaction's two accounts."""
    return fraud.transaction_velocity(read_staged(spark, data_dir))


def job_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job counts, outcomes, row counts and durations per day and job type."""
    return jobs.job_daily_stats(read_history(spark, data_dir))


def job_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed jobs by error signature."""
    return jobs.job_error_groups(read_history(spark, data_dir))


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive job failures and when each ended."""
    return jobs.job_failure_streaks(read_history(spark, data_dir))


def overlapping_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that ran concurrently with others."""
    return jobs.overlapping_jobs(read_history(spark, data_dir))


def job_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid job status transitions."""
    return jobs.job_event_anomalies(read_table(spark, data_dir, "job_events"))


def batch_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each batch's load and its publication in a full snapshot."""
    history_df = read_history(spark, data_dir)
    return jobs.batch_publish_lag(read_staged(spark, data_dir), history_df)
