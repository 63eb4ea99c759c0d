"""Tests that sketches meet their error bounds on tables large enough to saturate them."""

import math

import pytest

from tests.support.comparison import run_sql
from tests.support.datasets import empty_tables, write_dataset
from tests.support.rows import transaction
from txnflow.reports import queries
from txnflow.sql_files import load_sql

VALID_TRANSACTIONS_SQL = f"({load_sql('txnflow.operators', 'enriched_transactions')})"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Two days of high-cardinality data, with receivers on each side of the heavy-hitter cutoff."""
    receivers = ["hub"] * 20_000 + ["heavy"] * 300 + ["light"] * 239
    receivers += [f"M{i}" for i in range(60_000 - len(receivers))]
    rows = [
        transaction(
            i, step=i % 2 * 144, nameorig=f"C{i % 50_001}", namedest=name, amount=i + 1
        )
        for i, name in enumerate(receivers)
    ]
    tables = {**empty_tables(), "staged_transactions": rows}
    return write_dataset(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_distinct_account_estimates_are_within_five_percent(spark, data_dir):
    rows = run_reference_sql(
        f"SELECT transaction_day, nameorig, namedest FROM {VALID_TRANSACTIONS_SQL}",
        data_dir,
    )
    estimates = queries.approx_active_accounts(spark, data_dir).collect()
    assert sorted(day for day, *_ in estimates) == sorted({day for day, *_ in rows})
    for day, row_count, *approx_counts in estimates:
        day_rows = [row for row in rows if row[0] == day]
        week_rows = [row for row in rows if day - 6 <= row[0] <= day]
        distinct_accounts = [
            {row[1] for row in day_rows},
            {row[2] for row in day_rows},
            {row[1] for row in week_rows},
        ]
        assert row_count == len(day_rows)
        assert approx_counts == pytest.approx(
            list(map(len, distinct_accounts)), rel=0.05
        )


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, data_dir):
    sql = f"SELECT transaction_day, type, list(amount ORDER BY amount) FROM {VALID_TRANSACTIONS_SQL} GROUP BY ALL"
    amounts = {
        (day, txn_type): sorted_amounts
        for day, txn_type, sorted_amounts in run_reference_sql(sql, data_dir)
    }
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for day, txn_type, n, *quantiles in estimates:
        assert n == len(amounts[day, txn_type]) and quantiles == sorted(quantiles)
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.005) * n), 1)
            max_rank = math.ceil((prob + 0.005) * n)
            assert estimate in amounts[day, txn_type][min_rank - 1 : max_rank]


def test_finds_all_heavy_hitters_and_excludes_infrequent_receivers(spark, data_dir):
    counts = dict(
        run_reference_sql(
            f"SELECT namedest, count(*) FROM {VALID_TRANSACTIONS_SQL} GROUP BY ALL",
            data_dir,
        )
    )
    total = sum(counts.values())
    estimates = queries.approx_heavy_receivers(spark, data_dir).collect()
    heavy_hitters = {name for name, count in counts.items() if count >= 0.005 * total}
    assert heavy_hitters <= {row.namedest for row in estimates}
    for name, estimate, total_rows in estimates:
        assert total_rows == total and counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total
