"""Conform raw string rows to the staged table schema."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.clock import utc_now
from txnflow.errors import BatchRejectedError
from txnflow.functions.cells import (
    MISSING_TEXT,
    MISSING_TOKENS,
    to_integer,
    to_money,
    to_text,
)
from txnflow.functions.expressions import (
    identifier,
    true_condition_names,
    text,
    timestamp_ntz_literal,
)
from txnflow.scaling.running import row_number, with_running_aggregates
from txnflow.schemas import (
    BUSINESS_COLUMNS,
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    TEXT_COLUMNS,
    TEXT_LIMITS,
)

HAS_CONVERSION_ERRORS = "unfit_columns <> ''"


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Lowercase the column names without trimming, keeping the first of any duplicates."""
    lower_names = [name.lower() for name in rows.columns]
    by_position = rows.toDF(*(f"c{i}" for i in range(len(lower_names))))
    select_exprs = (
        f"c{lower_names.index(name)} AS {identifier(name)}"
        for name in dict.fromkeys(lower_names)
    )
    return by_position.selectExpr(*select_exprs)


def require_columns(
    rows: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Select `columns` in order, or raise `BatchRejectedError` listing all missing columns."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise BatchRejectedError(f"the rows lack the columns {', '.join(missing)}")
    return rows.selectExpr(*map(identifier, columns))


def coerce_integers(
    rows: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS
) -> DataFrame:
    """Cast to integers: truncated toward zero, 0 if missing or malformed, null if out of range."""
    return _convert_columns(rows, columns, to_integer)


def coerce_money(rows: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Cast to decimals: rounded to cents, 0 if missing or malformed, null if out of range."""
    return _convert_columns(rows, columns, to_money)


def coerce_strings(
    rows: DataFrame,
    columns: Sequence[str] = TEXT_COLUMNS,
    limits: Mapping[str, int] = TEXT_LIMITS,
    fill: str = MISSING_TEXT,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Replace missing strings with `fill` and overlong ones with null, leaving others unchanged."""
    return _with_columns(
        rows,
        {
            name: to_text(identifier(name), limits[name], fill, tokens)
            for name in columns
        },
    )


def conform_rows(raw: DataFrame) -> DataFrame:
    """Cast the business columns to their staged types without dropping any rows.

    A value that does not fit its type becomes null, and its column is listed in `unfit_columns`.
    """
    typed = (
        raw.transform(coerce_integers).transform(coerce_money).transform(coerce_strings)
    )
    failed_columns_sql = true_condition_names(
        {column: f"{column} IS NULL" for column in BUSINESS_COLUMNS}
    )
    return typed.selectExpr("*", f"{failed_columns_sql} AS unfit_columns")


def add_batch_metadata(
    rows: DataFrame, batch_id: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Add one `batch_id` and `loaded_at` to all rows, by default a new UUID and the current time."""
    return _with_batch_metadata(rows, text(batch_id or str(uuid4())), loaded_at)


def add_batch_metadata_per_row(batches: DataFrame) -> DataFrame:
    """Add a new UUID per row and the current time. Materialize the result to keep them stable."""
    return _with_batch_metadata(batches, "uuid()", None)


def assign_ids(rows: DataFrame, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Add a consecutive `id` column, starting at `start` and ordered by `order_by`."""
    numbered = with_running_aggregates(rows, [], order_by, id=row_number())
    return numbered.selectExpr(f"id + {start - 1} AS id", "* EXCEPT (id)")


def _convert_columns(
    rows: DataFrame, columns: Sequence[str], convert: Callable[[str], str]
) -> DataFrame:
    """Apply `convert` to all the columns in a single array transform.

    Repeating the expression per column makes the generated method too large for the JVM to
    JIT-compile, which halves throughput.
    """
    columns_sql = ", ".join(map(identifier, columns))
    converted = _with_columns(
        rows, {"_values": f"transform(array({columns_sql}), c -> {convert('c')})"}
    )
    element_exprs = {column: f"_values[{i}]" for i, column in enumerate(columns)}
    return _with_columns(converted, element_exprs).drop("_values")


def _with_batch_metadata(
    rows: DataFrame, batch_id_sql: str, loaded_at: datetime | None
) -> DataFrame:
    metadata = {
        "batch_id": batch_id_sql,
        "loaded_at": timestamp_ntz_literal(loaded_at or utc_now()),
    }
    return _with_columns(rows, metadata)


def _with_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
