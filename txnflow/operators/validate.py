"""Validation rules for publishing staged rows, and rejection reasons for rows that fail them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from txnflow.functions.expressions import (
    all_of,
    aliased_columns,
    true_condition_names,
    texts,
)
from txnflow.functions.transactions import TRANSACTION_TYPES
from txnflow.schemas import BALANCE_COLUMNS, NAME_COLUMNS

Rules = Mapping[str, str]


def validation_rules(types: Sequence[str] = TRANSACTION_TYPES) -> Rules:
    """Return the SQL predicates a valid row must satisfy, keyed by column. Nulls fail every rule.

    Flags, duplicates and consistency between balances and amount are deliberately not checked.
    """
    return {
        "amount": "amount > 0",
        "step": "step >= 0",
        "type": f"type IN ({texts(types)})",
        **{column: f"trim({column}) <> ''" for column in NAME_COLUMNS},
        **{column: f"{column} IS NOT NULL" for column in BALANCE_COLUMNS},
    }


VALIDATION_RULES = validation_rules()

# Balances are never null in the staged table, so readers can skip scanning those four columns.
STAGED_RULES = {
    column: rule
    for column, rule in VALIDATION_RULES.items()
    if column not in BALANCE_COLUMNS
}
IS_VALID_STAGED = all_of(STAGED_RULES.values())


def violation_sql(rule: str) -> str:
    """Return a SQL predicate that is true when `rule` is violated. It never evaluates to null."""
    return f"({rule}) IS NOT TRUE"


def valid_transactions(rows: DataFrame, rules: Rules = VALIDATION_RULES) -> DataFrame:
    """Return the rows that satisfy every rule, unchanged."""
    return rows.filter(all_of(rules.values()))


def filter_valid_staged(staged: DataFrame) -> DataFrame:
    """Return the valid rows, assuming the input satisfies the staged table's constraints."""
    return valid_transactions(staged, STAGED_RULES)


def invalid_transactions(rows: DataFrame, rules: Rules = VALIDATION_RULES) -> DataFrame:
    """Return exactly the rows `valid_transactions` drops, with all violated rules in `reasons`."""
    reasons = true_condition_names(
        {name: violation_sql(rule) for name, rule in rules.items()}
    )
    return rows.filter(violation_sql(all_of(rules.values()))).select(
        "*", *aliased_columns(reasons=reasons)
    )
