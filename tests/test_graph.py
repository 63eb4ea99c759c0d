"""Tests for transfer graph algorithms on hard topologies: long chains, hubs and near-cliques."""

import itertools
import random

import pytest

from tests.support.rows import staged, make_transfer, values
from txnflow.graph.communities import transfer_communities
from txnflow.graph.components import transfer_components
from txnflow.graph.cycles import transfer_cycles
from txnflow.graph.rank import account_flow_rank
from txnflow.graph.trace import fraud_money_trace


def make_transfer_chain(length):
    return [
        make_transfer(f"C{i:03}", f"C{i + 1:03}", step=i // 3) for i in range(length)
    ]


def test_long_chain_converges_to_one_component_in_few_iterations(spark, writes):
    self_loop = make_transfer("self", "self", isfraud=1)
    components_df = transfer_components(
        staged(spark, *make_transfer_chain(200), self_loop, self_loop)
    )
    summary_df = components_df.groupBy(
        "network", "network_size", "fraud_transfers"
    ).count()
    assert sorted(summary_df.collect()) == [("C000", 201, 0, 201), ("self", 1, 2, 1)]
    assert len(writes) < 30


def test_taint_propagates_in_few_iterations_and_respects_time_order(spark, writes):
    fraud = make_transfer("victim", "C000", step=0, isfraud=1)
    pre_taint_transfer = make_transfer("C100", "innocent", step=32)
    trace_df = fraud_money_trace(
        staged(spark, fraud, pre_taint_transfer, *make_transfer_chain(120)),
        plain_passes=1,
    )
    expected = [(f"C{i:03}", max(i - 1, 0) // 3, 1, i == 0) for i in range(121)]
    assert sorted(trace_df.collect()) == expected
    assert len(writes) < 25


def test_untainted_senders_do_not_affect_shortcutting(spark, writes):
    fraud = make_transfer("victim", "C000", step=0, isfraud=1)
    untainted = [
        {**transfer, "nameorig": f"A{transfer['nameorig']}"}
        for transfer in make_transfer_chain(120)
    ]
    trace_df = fraud_money_trace(
        staged(spark, fraud, *untainted, *make_transfer_chain(120)), plain_passes=1
    )
    assert values(trace_df, "tainted_transfers") == [1] * 121
    assert len(writes) < 25


def test_taint_with_shortcutting_matches_breadth_first_search(splitting_spark):
    rng = random.Random(3)
    transfers = [
        make_transfer(
            f"C{src}",
            f"C{src + rng.randint(-1, 2)}",
            step=src + rng.randint(0, 6),
            isfraud=0,
        )
        for src in rng.choices(range(40), k=300)
    ]
    transfers.append(make_transfer("victim", "C1", step=1, isfraud=1))
    tainted = [transfers[-1]]
    for source in tainted:
        visited = set(map(id, tainted))
        outgoing = (
            t
            for t in transfers
            if t["nameorig"] == source["namedest"] and id(t) not in visited
        )
        tainted += [
            transfer for transfer in outgoing if transfer["step"] >= source["step"]
        ]
    steps_by_account = {}
    for transfer in tainted:
        steps_by_account.setdefault(transfer["namedest"], []).append(transfer["step"])

    trace_df = fraud_money_trace(staged(splitting_spark, *transfers), plain_passes=0)

    assert 5 < len(steps_by_account)
    assert values(trace_df, "account", "first_step", "tainted_transfers") == sorted(
        (account, min(steps), len(steps)) for account, steps in steps_by_account.items()
    )


def test_each_directed_cycle_is_listed_once_with_bottleneck_amount(spark):
    forward = [
        make_transfer(a, b, amount=amount)
        for a, b, amount in ("ba5", "ba4", "ac8", "cb9")
    ]
    backward = [make_transfer(a, b, amount=1) for a, b in ("ab", "bc", "ca")]
    non_cycles = [make_transfer(a, b) for a, b in ("aa", "xy", "yz", "xz")]
    cycles_df = transfer_cycles(staged(spark, *forward, *backward, *non_cycles))
    assert sorted(cycles_df.collect()) == [("a", "b", "c", 1), ("a", "c", "b", 8)]


@pytest.mark.parametrize("iterations", [0, 5])
def test_flow_rank_matches_reference_pagerank(spark, iterations):
    amounts = {"ab": 3, "ac": 1, "ba": 2, "bb": 2, "cd": 7, "ea": 1}
    out_weights = {
        a: sum(amount for edge, amount in amounts.items() if edge[0] == a)
        for a in "abcde"
    }
    scores = dict.fromkeys("abcde", 1 / 5)
    for _ in range(iterations):
        contributions = dict.fromkeys(scores, scores["d"] / 5)
        for (a, b), amount in amounts.items():
            contributions[b] += scores[a] * amount / out_weights[a]
        scores = {
            account: 0.3 / 5 + 0.7 * share for account, share in contributions.items()
        }
    df = staged(
        spark,
        *(make_transfer(*edge, amount=amount) for edge, amount in amounts.items()),
    )
    ranks_df = account_flow_rank(df, iterations, damping=0.7)
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_recovers_planted_communities(spark):
    groups = {name: [f"{name}{i}" for i in range(6)] for name in "abcde"}
    internal_edges = [
        pair
        for members in groups.values()
        for pair in itertools.combinations(members, 2)
    ]
    bridge_edges = [(f"{a}0", f"{b}1") for a, b in itertools.pairwise("abcdea")]
    transfers = [
        make_transfer(*pair)
        for pair in (*internal_edges, *internal_edges, *bridge_edges)
    ]
    edge_cases = [
        make_transfer("nan", "nan", isfraud=1),
        make_transfer("a0", "ignored", amount=0),
    ]

    communities_df = transfer_communities(staged(spark, *transfers, *edge_cases))

    expected = [
        (account, members[0], 6, 30, 2, 0)
        for members in groups.values()
        for account in members
    ]
    assert sorted(communities_df.collect()) == [*expected, ("nan", "nan", 1, 1, 0, 1)]


def test_chain_with_increasing_weights_merges_until_no_modularity_gain(spark, writes):
    weights = range(1, 251)
    transfers = [
        transfer
        for transfer, weight in zip(make_transfer_chain(250), weights)
        for _ in range(weight)
    ]
    communities_df = (
        transfer_communities(staged(spark, *transfers)).drop("account").distinct()
    )
    communities = values(
        communities_df, "community", "inner_transfers", "border_transfers"
    )
    degree_shares = [
        (2 * inner + border) / (2 * len(transfers)) for _, inner, border in communities
    ]
    internal_share = sum(inner for _, inner, _ in communities) / len(transfers)
    assert internal_share - sum(share**2 for share in degree_shares) > 0.8
    for (first_account, _, _), share, prev_share in zip(
        communities[1:], degree_shares[1:], degree_shares
    ):
        assert int(first_account[1:]) / len(transfers) <= 2 * share * prev_share
    assert len(writes) < 3 * 25
