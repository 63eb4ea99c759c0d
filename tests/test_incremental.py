"""Tests for watermark-based incremental loads with late data, resets and interruptions."""

from datetime import date

import pytest

from tests.support.rows import (
    at,
    get_physical_plan,
    staged,
    stop,
    transaction,
    values,
)
from txnflow.data_folder import read_staged
from txnflow.functions.cursors import (
    DATE_WATERMARK,
    INTEGER_WATERMARK,
    TIMESTAMP_WATERMARK,
    parse_cursor,
)
from txnflow.operators.marks import incremental_scan
from txnflow.plans.totals import DAILY_TOTALS_KEY, daily_totals, merge_daily_totals
from txnflow.schemas import (
    DAILY_TOTALS_SCHEMA,
    ENRICHED_SCHEMA,
    MARK_LOG_SCHEMA,
    STAGED_SCHEMA,
)
from txnflow.sources.parquet import KeyedTable


def test_watermark_range_is_pushed_down_to_parquet_scan(spark, odd_dir):
    plan = get_physical_plan(
        incremental_scan(read_staged(spark, odd_dir), "step", 5, up_to=9)
    )
    assert "GreaterThan(step,5), LessThanOrEqual(step,9)" in plan


def test_date_watermark_selects_later_days(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2025-03-01', DATE '2025-03-04')) AS day"
    )
    incremental_df = incremental_scan(
        days_df, "day", date(2025, 3, 2), up_to=date(2025, 3, 3)
    )
    assert values(incremental_df, "day") == [date(2025, 3, 3)]


@pytest.mark.parametrize(
    "stored, kind, value",
    [
        ("-007", INTEGER_WATERMARK, -7),
        *(
            (invalid, INTEGER_WATERMARK, None)
            for invalid in (None, "", "+1", " 1", "1\n", "1.0", "١", "9" * 19)
        ),
        ("2025-03-09T02:30:00.123456", TIMESTAMP_WATERMARK, at()),
        ("2025-03-09 02:30:00.123456", TIMESTAMP_WATERMARK, None),
        ("2025-03-09T02:30:00", TIMESTAMP_WATERMARK, None),
        ("2025-03-09T02:30:00.123456+00:00", TIMESTAMP_WATERMARK, None),
        ("2025-02-30T00:00:00.000000", TIMESTAMP_WATERMARK, None),
        ("2025-03-09", DATE_WATERMARK, date(2025, 3, 9)),
        ("20250309", DATE_WATERMARK, None),
    ],
)
def test_stored_watermark_requires_exact_format(stored, kind, value):
    assert parse_cursor(stored, kind) == value


def test_daily_totals_merge_is_idempotent_and_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    df = read_staged(spark, odd_dir)
    totals_table = KeyedTable(
        spark, str(tmp_path / "totals"), DAILY_TOTALS_SCHEMA, DAILY_TOTALS_KEY
    )
    for increment_id in (0, 1, 1, 2, 0):
        merge_daily_totals(
            df.filter(f"pmod(id, 3) = {increment_id}"), increment_id, totals_table
        )
    merged_df = totals_table.read().drop("last_increment")
    assert sorted(merged_df.collect()) == sorted(daily_totals(df).collect())
