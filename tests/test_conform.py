"""Tests for casting raw strings to the staged schema and enforcing its constraints."""

import decimal
from decimal import Decimal
from uuid import UUID

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.rows import at, raw, staged, values
from txnflow.errors import BatchRejectedError
from txnflow.functions.expressions import text
from txnflow.operators.conform import (
    assign_ids,
    coerce_strings,
    conform_rows,
    normalize_columns,
    require_columns,
    add_batch_metadata,
)


def convert_cells(spark, column, cells):
    df = conform_rows(raw(spark, *({column: cell} for cell in cells)))
    return dict(zip(cells, values(df, column, by="row_id")))


def test_integers_truncate_toward_zero_and_malformed_values_become_zero(spark):
    expected = {
        "7": 7,
        "7.9": 7,
        "-1.9": -1,
        " 1e3 ": 1000,
        "0." + "9" * 50: 0,
        "-2147483648.9": -(2**31),
        "abc": 0,
        "NaN": 0,
        "5\n": 0,
        None: 0,
        "inf": None,
        "2147483648": None,
    }
    assert convert_cells(spark, "step", list(expected)) == expected


def test_money_rounds_half_away_from_zero_at_full_precision(spark):
    expected = {
        "12.5": Decimal("12.50"),
        "1.0E7": Decimal("10000000"),
        "1.005": Decimal("1.01"),
        "-0.005": Decimal("-0.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "1e-99999999999": 0,
        "0e99": 0,
        "1,000": 0,
        "1d": 0,
        "9999999999999999.995": None,
        "1e2147483647": None,
        "-INFINITY": None,
    }
    assert convert_cells(spark, "amount", list(expected)) == expected


NUMBERS = st.from_regex(
    r"[+-]?[0459]{1,18}(\.[0459]{0,35})?([eE][+-]?[0-3]?[0-9])?", fullmatch=True
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBERS, min_size=30, max_size=60))
def test_numeric_casts_match_exact_decimal_arithmetic(spark, cells):
    with decimal.localcontext(prec=200):
        truncated = {cell: int(Decimal(cell)) for cell in cells}
        rounded = {
            c: Decimal(c).quantize(Decimal("0.01"), decimal.ROUND_HALF_UP)
            for c in cells
        }
    expected_steps = {
        cell: n if -(2**31) <= n < 2**31 else None for cell, n in truncated.items()
    }
    expected_amounts = {
        cell: n if abs(n) < 10**16 else None for cell, n in rounded.items()
    }
    assert convert_cells(spark, "step", cells) == expected_steps
    assert convert_cells(spark, "amount", cells) == expected_amounts


def test_fills_missing_strings_and_preserves_valid_strings(spark):
    longest_name = "\U0001f600" * 64
    expected = {
        None: "nan",
        "": "nan",
        "NULL": "nan",
        " NULL": " NULL",
        longest_name: longest_name,
    }
    assert convert_cells(spark, "nameorig", [*expected, "x" * 65]) == {
        **expected,
        "x" * 65: None,
    }


def test_missing_tokens_and_fill_value_are_configurable(spark):
    df = coerce_strings(
        raw(spark, {"type": "?"}, {"type": "NA"}), fill="none", tokens=("?",)
    )
    assert values(df, "type", by="row_id") == ["none", "NA"]


def test_out_of_range_columns_are_listed_in_schema_order(spark):
    df = conform_rows(
        raw(spark, {"isfraud": "inf", "type": "x" * 33, "amount": "1e16"}, {})
    )
    assert values(df, "unfit_columns", by="row_id") == ["type,amount,isfraud", ""]


def test_normalize_columns_lowercases_without_trimming_and_keeps_first_duplicate(spark):
    df = normalize_columns(
        spark.sql("SELECT 1 AS Amount, 2 AS ` Step`, 3 AS AMOUNT, 4 AS `A.b`")
    )
    assert df.first().asDict() == {"amount": 1, " step": 2, "a.b": 4}


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(BatchRejectedError, match="type, amount$"):
        require_columns(raw(spark).drop("amount", "type"))


def test_batch_metadata_is_constant_across_partitions_and_actions(spark):
    batch_df = add_batch_metadata(spark.range(20, numPartitions=4)).select(
        "batch_id", "loaded_at"
    )
    (metadata,) = set(batch_df.collect() + batch_df.collect())
    assert UUID(metadata.batch_id).version == 4
    assert add_batch_metadata(spark.range(1), "given", at()).first()[1:] == (
        "given",
        at(),
    )


def test_assigns_consecutive_ids_from_start_value(splitting_spark):
    df = assign_ids(raw(splitting_spark, *[{}] * 40), ["-row_id"], start=2**40)
    assert values(df, "id", "row_id") == [(2**40 + i, 40 - i) for i in range(40)]


def test_string_literals_preserve_special_characters(spark):
    strings = [
        "O'Neil",
        "back\\slash\\",
        "\\n",
        "50%_",
        '"',
        "${spark.master}",
        "\\u0041",
        "a\nb",
    ]
    assert list(spark.range(1).selectExpr(*map(text, strings)).first()) == strings
