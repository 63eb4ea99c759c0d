"""Tests that split windows and salted joins match native Spark results and mitigate data skew."""

import pytest
from pyspark.sql import functions as F

from tests.support.rows import get_physical_plan
from txnflow.scaling import running
from txnflow.scaling.joins import join_many_to_many, lookup
from txnflow.scaling.running import (
    previous_row,
    row_number,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from txnflow.session import default_settings

ROWS = 3000


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have the key 'hot' and some keys are null."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 401) END AS key",
        "IF(id % 5 = 0, NULL, id % 11) AS coarse",
        "IF(id % 4 = 0 OR id < 900, NULL, hash(id) % 1000) AS value",
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest output partition, with AQE disabled."""
    with default_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = [
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def collect_sorted(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("group_by", [["key"], []])
def test_split_running_aggregates_match_native_window(splitting_spark, group_by):
    df = make_skewed_df(splitting_spark)
    window_spec = f"{'PARTITION BY key' if group_by else ''} ORDER BY coarse, -id"
    expected = df.selectExpr(
        "*",
        f"row_number() OVER ({window_spec})",
        f"sum(value) OVER ({window_spec})",
        f"min(value) OVER ({window_spec})",
        f"max(value) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"lag(struct(id, value)) OVER ({window_spec})",
    )
    result = with_running_aggregates(
        df,
        group_by,
        ["coarse", "-id"],
        place=row_number(),
        total=running_sum("value"),
        least=running_min("value"),
        most_before=running_max("value", inclusive=False),
        before=previous_row("id", "value"),
    )
    assert "_block" in get_physical_plan(result)
    assert sorted(result.collect()) == sorted(expected.collect())


def test_single_group_is_distributed_across_partitions(splitting_spark):
    hot_key_df = make_skewed_df(splitting_spark).filter("key = 'hot'")
    result = with_running_aggregates(hot_key_df, ["key"], ["id"], place=row_number())
    assert max_partition_share(result) == pytest.approx(1 / 8, rel=0.1)
    assert "hashpartitioning(_w" not in get_physical_plan(
        result
    ), "the window must not shuffle again"


def test_plan_stays_small_with_thousands_of_blocks(splitting_spark, monkeypatch):
    monkeypatch.setattr(running, "MAX_BLOCK_ROWS", 8)
    df = splitting_spark.range(30_000).selectExpr("id", "id % 2 AS key")
    result = with_running_aggregates(df, ["key"], ["id"], place=row_number())
    assert result.coalesce(4).filter("place = id DIV 2 + 1").count() == 30_000
    assert get_physical_plan(result).count("_block") < 200


def test_small_input_uses_native_window(spark):
    assert "Join" not in get_physical_plan(
        with_running_aggregates(
            make_skewed_df(spark), ["key"], ["id"], place=row_number()
        )
    )


def keys(spark):
    """Build a lookup table with one row for the hot key and for most of the other keys."""
    return spark.range(300).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS found"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(splitting_spark, how):
    df = make_skewed_df(splitting_spark)
    lookup_df = keys(splitting_spark)
    result = lookup(df, lookup_df, ["key"], spread_by="id", how=how)
    assert "_salt" in get_physical_plan(result)
    assert collect_sorted(result) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_reduces_partition_skew(splitting_spark):
    df = make_skewed_df(splitting_spark)
    lookup_df = keys(splitting_spark)
    assert max_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup(df, lookup_df, ["key"], "id", "left")) < 1 / 4


def test_lookup_matches_int_and_bigint_join_keys(splitting_spark):
    df = splitting_spark.range(300).selectExpr("id", "int(id % 2) AS key")
    lookup_df = splitting_spark.sql("SELECT explode(array(0L, 1L, 99999999999)) AS key")
    assert lookup(df, lookup_df, ["key"], spread_by="id").count() == 300


def test_lookup_rejects_join_type_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        lookup(make_skewed_df(spark), keys(spark), ["key"], "id", "full")


def test_join_skewed_on_both_sides_emits_each_pair_once(splitting_spark):
    left_df = make_skewed_df(splitting_spark).filter("id < 150").select("key", "id")
    right_df = (
        make_skewed_df(splitting_spark)
        .filter("id < 90")
        .selectExpr("key", "id AS other")
    )
    result = join_many_to_many(left_df, right_df, ["key"], spread_by=("id", "other"))
    assert collect_sorted(result) == collect_sorted(left_df.join(right_df, "key"))
    assert max_partition_share(result) < 1 / 4
