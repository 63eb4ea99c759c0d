"""Modularity-based community detection on the transfer graph.

Communities are merged level by level for as long as that increases modularity: the fraction of
transfers that stay within a community, minus the fraction expected at random.
"""

import logging

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.graph.links import (
    join_node_attribute,
    resolve_representatives,
    get_transfer_edges,
)
from txnflow.scaling.joins import lookup
from txnflow.sources.scratch import ScratchDir, materialize

log = logging.getLogger(__name__)


def transfer_communities(staged_df: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each account to a connected community, labelled with its smallest account name.

    The other columns hold community metrics: its size, its internal and cross-community transfer
    counts, and the number of confirmed fraud transfers its accounts sent. A higher `resolution`
    produces smaller communities.
    """
    agg_exprs = aliased_columns(
        inner_transfers="sum(IF(src = dst, weight, 0)) DIV 2",
        border_transfers="sum(IF(src = dst, 0, weight))",
        fraud_transfers="sum(frauds)",
    )
    with ScratchDir(staged_df.sparkSession) as scratch:
        edges_df = scratch.store(
            get_transfer_edges(staged_df)
            .selectExpr(
                "stack(2, src, dst, fraud, dst, src, false) AS (src, dst, fraud)"
            )
            .groupBy("src", "dst")
            .agg(*aliased_columns(weight="count(*)", frauds="count_if(fraud)"))
        )
        members_df, community_edges_df = detect_communities(
            edges_df, scratch, resolution
        )
        metrics_df = community_edges_df.groupBy(*aliased_columns(leader="src")).agg(
            *agg_exprs
        )
        communities_df = members_df.groupBy("leader").agg(
            *aliased_columns(community="min(node)", community_size="count(*)")
        )
        enriched_df = lookup(
            members_df,
            communities_df.join(metrics_df, "leader"),
            ["leader"],
            spread_by="node",
        )
        return materialize(
            enriched_df.selectExpr("node AS account", "* EXCEPT (node, leader)")
        )


def detect_communities(
    edges_df: DataFrame, scratch: ScratchDir, resolution: float
) -> tuple[DataFrame, DataFrame]:
    """Return the `node` to `leader` mapping and the edges aggregated between and within communities.

    `edges_df` must be stored in `scratch` and contain each edge in both directions, with a `weight`
    and any other count columns. Merging stops only when no pairwise merge increases modularity.

    Levels alternate between two strategies. On even levels, nodes join neighbours with a higher
    weighted degree, which collapses the accounts around a hub in one step. On odd levels, a hash
    selects a pseudo-random half of the nodes to move, so that a constant fraction merges even
    along a chain of increasing weights.
    """
    (total_weight,) = edges_df.selectExpr("coalesce(sum(weight), 1)").collect()[0]
    sum_exprs = {
        name: f"sum({name})" for name in edges_df.columns if name not in ("src", "dst")
    }
    levels = []
    while True:
        move_condition = (
            f"xxhash64({len(levels)}, src) < 0" if len(levels) % 2 else "best.heavier"
        )
        proposals_df, candidate_count = scratch.store_and_count(
            _propose_moves(edges_df, resolution / total_weight, move_condition),
            where="gain > 0",
        )
        log.info(
            "at level %d, %d groups would gain by a merge", len(levels), candidate_count
        )
        if not candidate_count:
            levels.append(proposals_df.selectExpr("node", "host AS leader"))
            return scratch.store(resolve_representatives(levels, scratch)), edges_df
        levels.append(scratch.store(_accept_moves(proposals_df)))
        contracted_df = scratch.store(
            join_node_attribute(edges_df, levels[-1])
            .groupBy(*aliased_columns(src="src_leader", dst="dst_leader"))
            .agg(*aliased_columns(**sum_exprs))
        )
        scratch.release(edges_df, proposals_df)
        edges_df = contracted_df


def _propose_moves(
    edges_df: DataFrame, null_model_scale: float, move_condition: str
) -> DataFrame:
    """Propose the neighbour with the highest modularity gain as each node's merge target (`host`).

    A node targets itself if no gain is positive or `move_condition` is false.
    """
    degrees_df = edges_df.groupBy(*aliased_columns(node="src")).agg(
        *aliased_columns(weight="double(sum(weight))")
    )
    best_move_expr = f"""max(struct(
        IF(src = dst, 0D, weight - {null_model_scale:e} * (src_weight * dst_weight)) AS gain,
        xxhash64(dst) AS tie_break,
        dst,
        dst_weight > src_weight OR (dst_weight = src_weight AND dst > src) AS heavier
    ))"""
    target_expr = f"IF(best.gain > 0 AND {move_condition}, best.dst, src)"
    return (
        join_node_attribute(edges_df, degrees_df)
        .groupBy("src")
        .agg(*aliased_columns(best=best_move_expr))
        .selectExpr("src AS node", f"{target_expr} AS host", "best.gain")
    )


def _accept_moves(proposals_df: DataFrame) -> DataFrame:
    """Accept only moves whose target is not itself moving, so every community stays connected."""
    stationary_df = proposals_df.filter("node = host").selectExpr(
        "host", "true AS stays"
    )
    return lookup(
        proposals_df, stationary_df, ["host"], spread_by="node", how="left"
    ).selectExpr("node", "IF(stays, host, node) AS leader")
