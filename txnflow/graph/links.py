"""Helpers for building transfer edges and contracting nodes into groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnflow.operators.validate import filter_valid_staged
from txnflow.scaling.joins import SkewedKey, lookup
from txnflow.scaling.sizing import fits_broadcast
from txnflow.sources.scratch import ScratchDir


def get_transfer_edges(staged_df: DataFrame) -> DataFrame:
    """Return valid transfers as directed edges from `src` to `dst`."""
    return (
        filter_valid_staged(staged_df)
        .filter("type = 'TRANSFER'")
        .selectExpr(
            "nameorig AS src",
            "namedest AS dst",
            "step",
            "amount",
            "isfraud = 1 AS fraud",
        )
    )


def join_node_attribute(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Left join a node attribute to materialized edges as `src_<attribute>` and `dst_<attribute>`.

    `nodes_df` must contain `node` and exactly one attribute column.
    """
    (attribute,) = set(nodes_df.columns) - {"node"}
    joined_df = edges_df
    for join_key, salt_column in (("src", "dst"), ("dst", "src")):
        endpoint_df = nodes_df.selectExpr(
            f"node AS {join_key}", f"{attribute} AS {join_key}_{attribute}"
        )
        joined_df = SkewedKey(edges_df, [join_key], spread_by=salt_column).join(
            joined_df, endpoint_df, "left"
        )
    return joined_df


def resolve_representatives(
    levels: Sequence[DataFrame], scratch: ScratchDir
) -> DataFrame:
    """Map each `node` of the first level to its final representative (`leader`).

    Each level maps nodes to representatives, which become the nodes of the next level. A
    representative absent from the next level is final. Levels are resolved in reverse order, so
    the smallest are joined first.
    """
    resolved_df = levels[-1]
    for level_df in reversed(levels[:-1]):
        next_level_df = resolved_df.selectExpr(
            "node AS leader", "leader AS last_leader"
        )
        resolved_df = lookup(
            level_df, next_level_df, ["leader"], spread_by="node", how="left"
        ).selectExpr("node", "coalesce(last_leader, leader) AS leader")
        if not fits_broadcast(level_df):
            resolved_df = scratch.store(resolved_df)
    return resolved_df
