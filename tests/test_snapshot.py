"""Tests for publishing a full snapshot of the staged table."""

import pytest

from tests.support.rows import (
    get_physical_plan,
    staged,
    stop,
    values,
)
from txnflow.data_folder import read_staged
from txnflow.operators.enrich import validate_and_enrich
from txnflow.schemas import ENRICHED_SCHEMA, STAGED_SCHEMA
from txnflow.sources.parquet import ParquetTable


@pytest.fixture
def source(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "staged"), STAGED_SCHEMA)


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "snapshot"), ENRICHED_SCHEMA)


def counts(metrics):
    return metrics.rows_read, metrics.rows_written


def test_publish_plan_has_no_shuffle_or_python_udf(spark, odd_dir):
    plan = get_physical_plan(validate_and_enrich(read_staged(spark, odd_dir)))
    assert "Exchange" not in plan and "Python" not in plan
