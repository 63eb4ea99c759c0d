"""Connected components of the transfer graph."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.graph.links import (
    join_node_attribute,
    resolve_representatives,
    get_transfer_edges,
)
from txnflow.scaling.joins import lookup
from txnflow.sources.scratch import ScratchDir, materialize


def transfer_components(staged_df: DataFrame) -> DataFrame:
    """Return each account with its component's smallest name, size and confirmed fraud count."""
    with ScratchDir(staged_df.sparkSession) as scratch:
        edges_df = scratch.store(
            get_transfer_edges(staged_df)
            .groupBy(*aliased_columns(src="least(src, dst)", dst="greatest(src, dst)"))
            .agg(*aliased_columns(frauds="count_if(fraud)"))
        )
        members_df = materialize(
            edges_df.selectExpr("stack(2, src, frauds, dst, 0L) AS (node, frauds)")
            .groupBy("node")
            .agg(*aliased_columns(frauds="sum(frauds)"))
            .join(connected_components(edges_df, scratch), "node")
        )
    components_df = members_df.groupBy("leader").agg(
        *aliased_columns(
            network="min(node)", network_size="count(*)", fraud_transfers="sum(frauds)"
        )
    )
    return lookup(members_df, components_df, ["leader"], spread_by="node").selectExpr(
        "node AS account", "network", "network_size", "fraud_transfers"
    )


def connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` in the materialized edges to its component's representative (`leader`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into a nearby one and drops the resulting self-loops. The graph shrinks by a constant factor
    each time, so even a long chain converges in a logarithmic number of iterations.
    """
    levels = []
    while True:
        levels.append(
            scratch.store(_pick_local_representatives(edges_df, seed=len(levels)))
        )
        contracted_df, edge_count = scratch.store_and_count(
            join_node_attribute(edges_df, levels[-1])
            .filter("src_leader <> dst_leader")
            .selectExpr(
                "least(src_leader, dst_leader) AS src",
                "greatest(src_leader, dst_leader) AS dst",
            )
            .distinct()
        )
        if len(levels) > 1:
            scratch.release(edges_df)
        edges_df = contracted_df
        if not edge_count:
            return resolve_representatives(levels, scratch)


def _pick_local_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Point each node to the lowest hash among itself and its neighbours, then pointer-jump once."""

    def hash_sort_key(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS rank, {node} AS name)"

    parents_df = (
        edges_df.selectExpr(
            "explode(array(src, dst)) AS node",
            f"least({hash_sort_key('src')}, {hash_sort_key('dst')}) AS lower",
        )
        .groupBy("node")
        .agg(*aliased_columns(pick="min(lower).name"))
    )
    grandparents_df = parents_df.selectExpr("node AS pick", "pick AS leader")
    return lookup(parents_df, grandparents_df, ["pick"], spread_by="node").select(
        "node", "leader"
    )
