"""Detection of directed three-account cycles in the transfer graph."""

from pyspark.sql import DataFrame

from txnflow.functions.expressions import sum_money, aliased_columns
from txnflow.graph.links import join_node_attribute, get_transfer_edges
from txnflow.scaling.joins import lookup
from txnflow.sources.scratch import ScratchDir


def transfer_cycles(staged_df: DataFrame) -> DataFrame:
    """Return each directed 3-cycle once, smallest account name first, with its minimum edge total.

    Each cycle is enumerated only from its lowest-degree account. With m edges, an account has at
    most about sqrt(2m) higher-degree neighbours, which avoids pairing up all neighbours of a hub.
    """
    scratch = ScratchDir(staged_df.sparkSession)
    edges_df = scratch.store(
        get_transfer_edges(staged_df)
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(*aliased_columns(total=sum_money("amount")))
    )
    candidate_nodes_df = (
        edges_df.selectExpr("stack(2, src, true, dst, false) AS (node, sends)")
        .groupBy("node")
        .agg(
            *aliased_columns(
                degree="count(*)", relays="bool_or(sends) AND NOT bool_and(sends)"
            )
        )
        .filter("relays")
        .selectExpr("node", "struct(degree, node) AS rank")
    )
    ranked_edges_df = scratch.store(
        join_node_attribute(edges_df, candidate_nodes_df)
        .filter("src_rank IS NOT NULL AND dst_rank IS NOT NULL")
        .selectExpr("src", "dst", "total", "src_rank < dst_rank AS rises")
    )

    incoming_df = ranked_edges_df.filter("NOT rises").selectExpr(
        "src AS a", "dst AS b", "total AS a_to_b"
    )
    outgoing_df = ranked_edges_df.filter("rises").selectExpr(
        "src AS b", "dst AS c", "total AS b_to_c"
    )
    closing_df = ranked_edges_df.selectExpr("src AS c", "dst AS a", "total AS c_to_a")
    paths_df = incoming_df.join(outgoing_df, "b").filter("a <> c")
    return (
        lookup(paths_df, closing_df, ["c", "a"], spread_by="b")
        .selectExpr(
            "least(array(a, b, c), array(b, c, a), array(c, a, b)) AS circle",
            "least(a_to_b, b_to_c, c_to_a) AS circled_amount",
        )
        .selectExpr(
            "circle[0] AS account_a",
            "circle[1] AS account_b",
            "circle[2] AS account_c",
            "circled_amount",
        )
    )
