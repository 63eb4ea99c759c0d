"""Format, parse and filter on cursor values: integer, date and timestamp watermarks."""

import re
from datetime import date, datetime

from pyspark.sql.types import DataType, DateType, IntegralType, TimestampNTZType

from txnflow.functions.expressions import (
    all_of,
    identifier,
    text,
    timestamp_ntz_literal,
)

Cursor = int | date | datetime

# Cursor column types as recorded in the watermark log.
INTEGER_WATERMARK = "column_int"
DATE_WATERMARK = "column_date"
TIMESTAMP_WATERMARK = "column_datetime"

_INTEGER_PATTERN = "-?[0-9]{1,18}"


def get_watermark_type(column_type: DataType) -> str:
    """Return the watermark type for a cursor column's data type."""
    if isinstance(column_type, IntegralType):
        return INTEGER_WATERMARK
    if isinstance(column_type, DateType):
        return DATE_WATERMARK
    if isinstance(column_type, TimestampNTZType):
        return TIMESTAMP_WATERMARK
    raise TypeError(
        f"a mark cannot follow a column of type {column_type.simpleString()}"
    )


def format_cursor(value: Cursor) -> str:
    """Serialize a cursor value for the watermark log."""
    return (
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else str(value)
    )


def parse_cursor(serialized: str | None, watermark_type: str) -> Cursor | None:
    """Parse a stored cursor, or return None if it does not strictly match the type's format."""
    if serialized is None:
        return None
    if watermark_type == INTEGER_WATERMARK:
        return int(serialized) if re.fullmatch(_INTEGER_PATTERN, serialized) else None
    try:
        value = (
            datetime if watermark_type == TIMESTAMP_WATERMARK else date
        ).fromisoformat(serialized)
    except ValueError:
        return None
    is_naive = getattr(value, "tzinfo", None) is None
    return value if is_naive and format_cursor(value) == serialized else None


def integer_cursor_expr(serialized: str) -> str:
    """Build an expression that parses an integer watermark, yielding null if it is malformed."""
    anchored_pattern = text(rf"^{_INTEGER_PATTERN}\z")
    return f"IF({serialized} RLIKE {anchored_pattern}, try_cast({serialized} AS BIGINT), NULL)"


def cursor_range_predicate(
    column: str, lower_bound: Cursor | None = None, upper_bound: Cursor | None = None
) -> str:
    """Build a pushdown-friendly predicate for `lower_bound < column <= upper_bound`.

    Rows with a null cursor are included only when there is no lower bound.
    """
    cursor = identifier(column)
    conditions = ["true"]
    if lower_bound is not None:
        conditions.append(f"{cursor} > {_to_sql_literal(lower_bound)}")
    if upper_bound is not None:
        null_clause = f" OR {cursor} IS NULL" if lower_bound is None else ""
        conditions.append(f"{cursor} <= {_to_sql_literal(upper_bound)}{null_clause}")
    return all_of(conditions)


def _to_sql_literal(value: Cursor) -> str:
    if isinstance(value, datetime):
        return timestamp_ntz_literal(value)
    if isinstance(value, date):
        return f"DATE '{format_cursor(value)}'"
    return f"{value:d}"
