"""Helpers for building Spark SQL expressions."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, aliasing each expression to its keyword."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal that is also safe from Spark's `${...}` substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def texts(values: Iterable[str]) -> str:
    """Build comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(text, values))


def timestamp_ntz_literal(value: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal, which is unaffected by time zone settings."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Build a comma-separated list of the names of the true conditions, preserving order."""
    name_exprs = ", ".join(
        f"IF({sql}, {text(name)}, NULL)" for name, sql in conditions.items()
    )
    return f"concat_ws(',', {name_exprs})"


def sum_money(amount: str, where: str | None = None) -> str:
    """Sum `amount` exactly over a group, optionally filtered by `where`; 0 if no rows match.

    Values are widened first so that the sum is a decimal(38,2), which cannot overflow in practice.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum(CAST({amount} AS DECIMAL(28,2))){filter_clause}, 0)"


def seconds_between(start: str, end: str) -> str:
    """Compute exact seconds between TIMESTAMP_NTZ values, regardless of the session time zone."""
    return f"CAST({end} - {start} AS DECIMAL(18,6))"


def descending_time_key(timestamp: str) -> str:
    """Build a numeric key that orders TIMESTAMP_NTZ values newest first in ascending-only sorts."""
    return seconds_between(timestamp, timestamp_ntz_literal(datetime(1970, 1, 1)))
