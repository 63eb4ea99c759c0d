"""Entry points that run individual operators on a data folder to inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from txnflow.data_folder import read_history, read_staged, read_table
from txnflow.functions.cursors import INTEGER_WATERMARK, parse_cursor
from txnflow.operators import conform, enrich, marks, validate
from txnflow.schemas import INTEGER_COLUMNS, MONEY_COLUMNS, TEXT_COLUMNS
from txnflow.sources.scratch import materialize


def coerced_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step and flags of every raw row, cast to integers."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return conform.coerce_integers(raw).select("row_id", *INTEGER_COLUMNS)


def coerced_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and balances of every raw row, cast to decimals."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return conform.coerce_money(raw).select("row_id", *MONEY_COLUMNS)


def coerced_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and account names of every raw row, with missing values filled."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return conform.coerce_strings(raw).select("row_id", *TEXT_COLUMNS)


def conform_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to the staged types, listing the columns that would fail a load."""
    return conform.conform_rows(read_table(spark, data_dir, "raw_transactions"))


def raw_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id each raw row would be assigned if all exports were loaded in order."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return conform.assign_ids(
        raw.select("export_id", "row_id"), ["export_id", "row_id"]
    )


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that pass validation, unchanged."""
    return validate.valid_transactions(read_staged(spark, data_dir))


def balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination balance changes of each staged row."""
    rows = enrich.balance_changes(read_staged(spark, data_dir))
    return rows.select("id", "balance_change_orig", "balance_change_dest")


def step_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction hour and day of each valid row."""
    rows = enrich.step_calendar(valid_transactions(spark, data_dir))
    return rows.select("id", "step", "transaction_hour", "transaction_day")


def amount_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount category of each valid row."""
    rows = enrich.amount_category(valid_transactions(spark, data_dir))
    return rows.select("id", "amount", "amount_category")


def current_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of every high-water mark."""
    return marks.get_mark_state(read_table(spark, data_dir, "mark_log"))


def rows_above_step_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows, valid or not, that the next incremental load on `step` would read."""
    latest_record = current_marks(spark, data_dir).filter("name = 'step_mark'").first()
    watermark = (
        parse_cursor(latest_record.value, INTEGER_WATERMARK) if latest_record else None
    )
    return marks.incremental_scan(read_staged(spark, data_dir), "step", watermark)
