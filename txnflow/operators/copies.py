"""Deduplication of transactions that were loaded more than once."""

from pyspark.sql import DataFrame, GroupedData

from txnflow.functions.expressions import aliased_columns
from txnflow.schemas import BUSINESS_COLUMNS, BATCH_METADATA_COLUMNS


def group_by_transaction(rows: DataFrame, *extra_keys: str) -> GroupedData:
    """Group rows by all business columns and any `extra_keys`."""
    # Put amount first: in a sort-based aggregation, it resolves nearly every key comparison.
    return rows.groupBy(
        "amount", *(name for name in BUSINESS_COLUMNS if name != "amount"), *extra_keys
    )


def deduplicate_transactions(staged: DataFrame) -> DataFrame:
    """Keep the row with the smallest id per transaction, with the occurrence count in `copies`."""
    first_row_sql = f"min(struct(id, {', '.join(BATCH_METADATA_COLUMNS)}))"
    grouped = group_by_transaction(staged).agg(
        *aliased_columns(first=first_row_sql, copies="count(*)")
    )
    metadata_columns = (f"first.{column}" for column in BATCH_METADATA_COLUMNS)
    return grouped.selectExpr(
        "first.id", *BUSINESS_COLUMNS, *metadata_columns, "copies"
    )
