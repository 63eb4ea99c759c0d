"""Amount-weighted PageRank, which measures where transferred money tends to accumulate."""

from functools import reduce

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.graph.links import join_node_attribute, get_transfer_edges
from txnflow.scaling.joins import SkewedKey
from txnflow.sources.scratch import ScratchDir

ITERATIONS = 20
DAMPING = 0.85
HOPS_PER_CHECKPOINT = 4


def account_flow_rank(
    staged_df: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each account's PageRank `score` after exactly `iterations` updates.

    Scores start uniform. Each update propagates them along the edges and uniformly redistributes
    the mass lost to damping and dangling nodes (accounts that sent nothing). The final score is
    therefore a linear combination of k-hop flows that start with one unit at every account. These
    flows need no global sum between hops, so they are computed first and combined at the end.
    """
    scratch = ScratchDir(staged_df.sparkSession)
    accounts_df, edges_df = _build_indexed_graph(get_transfer_edges(staged_df), scratch)
    src_key = SkewedKey(edges_df, ["src"], spread_by="dst")
    flow_df = accounts_df.selectExpr("number AS src", "1D AS held", "0 AS hops")

    checkpoints, pending_dfs = [flow_df], []
    for hops in range(1, iterations + 1):
        flow_df = (
            src_key.join(edges_df, flow_df)
            .groupBy(*aliased_columns(src="dst"))
            .agg(
                *aliased_columns(held=f"{damping}D * sum(held * share)", hops=str(hops))
            )
        )
        pending_dfs.append(flow_df)
        if len(pending_dfs) == HOPS_PER_CHECKPOINT or hops == iterations:
            checkpoints.append(scratch.store(_union_all(pending_dfs)))
            flow_df = checkpoints[-1].filter(f"hops = {hops}")
            pending_dfs = []
    all_flows_df = _union_all(checkpoints)

    mass_by_hop = dict(all_flows_df.groupBy("hops").sum("held").collect())
    weights_sql = ", ".join(
        f"{weight!r}D" for weight in _compute_hop_weights(mass_by_hop, iterations)
    )
    return (
        all_flows_df.groupBy(*aliased_columns(number="src"))
        .agg(*aliased_columns(score=f"sum(held * array({weights_sql})[hops])"))
        .join(accounts_df, "number")
        .selectExpr("node AS account", "score")
    )


def _build_indexed_graph(
    transfers_df: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return accounts with an integer ID (`number`), and the edges between those IDs.

    An edge's `share` is its fraction of the sender's total outgoing amount. Every hop shuffles the
    keys, and integers are much cheaper to shuffle than account names.
    """
    edge_totals_df = scratch.store(
        transfers_df.groupBy("src", "dst").agg(
            *aliased_columns(sent="sum(double(amount))")
        )
    )
    accounts_df = scratch.store(
        edge_totals_df.selectExpr("stack(2, src, sent, dst, 0D) AS (node, sent)")
        .groupBy("node")
        .agg(*aliased_columns(sent="sum(sent)"))
        .selectExpr("*", "monotonically_increasing_id() AS number")
    )
    edges_df = join_node_attribute(
        edge_totals_df,
        accounts_df.selectExpr("node", "struct(number, sent) AS account"),
    )
    return accounts_df, scratch.store(
        edges_df.selectExpr(
            "src_account.number AS src",
            "dst_account.number AS dst",
            "sent / src_account.sent AS share",
        )
    )


def _compute_hop_weights(mass_by_hop: dict[int, float], iterations: int) -> list[float]:
    """Return each flow's weight, indexed by hop count, so scores sum to 1 after every update."""
    weights = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_hop.get(hops, 0.0)
            for hops, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_hop.get(0, 1.0))
    return weights


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
