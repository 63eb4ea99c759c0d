"""Taint propagation from confirmed fraud through subsequent transfers."""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, count, repeat

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns
from txnflow.graph.links import get_transfer_edges
from txnflow.scaling.joins import SkewedKey, lookup
from txnflow.scaling.running import running_max, with_running_aggregates
from txnflow.sources.scratch import ScratchDir, materialize

# Most paths end within a few hops, so shortcut edges are only built after this many passes.
SINGLE_HOP_PASSES = 8
# Each pass stores only a delta. Deltas are compacted into one table once there are this many.
MAX_STORED_DELTAS = 8


def fraud_money_trace(
    staged_df: DataFrame, plain_passes: int = SINGLE_HOP_PASSES
) -> DataFrame:
    """Find every account that fraudulent funds could have reached, over paths of any length.

    A transfer is tainted if it is confirmed fraud, or if its sender received a tainted transfer at
    or before that step. Each pass expands only the frontier: the accounts whose earliest tainted
    step changed in the previous pass.
    """
    agg_exprs = aliased_columns(
        first_step="min(step)",
        tainted_transfers="sum(tainted)",
        direct="bool_or(frauds > 0)",
    )
    with ScratchDir(staged_df.sparkSession) as scratch:
        edges_df = scratch.store(
            get_transfer_edges(staged_df)
            .groupBy("src", "dst", "step")
            .agg(*aliased_columns(transfers="count(*)", frauds="count_if(fraud)"))
        )
        src_key = SkewedKey(edges_df, ["src"], spread_by="dst, step")
        return materialize(
            src_key.join(
                edges_df,
                _propagate_taint(edges_df, src_key, plain_passes, scratch),
                "left",
            )
            .selectExpr("*", "IF(since <= step, transfers, frauds) AS tainted")
            .filter("tainted > 0")
            .groupBy(*aliased_columns(account="dst"))
            .agg(*agg_exprs)
        )


def _propagate_taint(
    edges_df: DataFrame, src_key: SkewedKey, plain_passes: int, scratch: ScratchDir
) -> DataFrame:
    """Return each tainted account (`src`) with the earliest step it was tainted at (`since`)."""
    single_hops_df = edges_df.selectExpr("*", "step AS departs")
    fraud_by_recipient = edges_df.filter("frauds > 0").groupBy(
        *aliased_columns(src="dst")
    )
    deltas = [
        scratch.store(fraud_by_recipient.agg(*aliased_columns(since="min(step)")))
    ]
    shortcut_iter = chain.from_iterable(
        _iter_shortcut_edges(*edges_and_seed, scratch)
        for edges_and_seed in _iter_pruned_edges(edges_df, scratch)
    )
    for shortcuts_df in chain(repeat(None, plain_passes), shortcut_iter):
        tainted_df = reduce(DataFrame.union, deltas)
        arrivals_df = _get_tainted_arrivals(src_key.join(single_hops_df, deltas[-1]))
        if shortcuts_df is not None:
            arrivals_df = arrivals_df.union(
                _get_tainted_arrivals(
                    lookup(shortcuts_df, tainted_df, ["src"], "dst, step")
                )
            )
        frontier_df, frontier_size = scratch.store_and_count(
            _filter_earlier_arrivals(tainted_df, arrivals_df)
        )
        earliest_df = tainted_df.groupBy("src").agg(
            *aliased_columns(since="min(since)")
        )
        if not frontier_size:
            break
        if len(deltas) >= MAX_STORED_DELTAS:
            stale_deltas = deltas
            deltas = [scratch.store(earliest_df)]
            scratch.release(*stale_deltas)
        deltas.append(frontier_df)
    return earliest_df


def _get_tainted_arrivals(outgoing_df: DataFrame) -> DataFrame:
    return outgoing_df.filter("since <= departs").selectExpr(
        "dst AS src", "step AS arrival"
    )


def _filter_earlier_arrivals(
    tainted_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Return the accounts that are newly tainted, or tainted earlier than previously recorded."""
    return (
        tainted_df.unionByName(arrivals_df, allowMissingColumns=True)
        .groupBy("src")
        .agg(*aliased_columns(known="min(since)", since="min(arrival)"))
        .filter("known IS NULL OR since < known")
        .drop("known")
    )


def _iter_pruned_edges(
    edges_df: DataFrame, scratch: ScratchDir
) -> Iterator[tuple[DataFrame, int]]:
    """Yield progressively pruned edges, each time with a new seed.

    Each round drops non-fraud edges whose sender has received nothing by that step. These edges
    can never be tainted and would only divert shortcuts onto untainted paths.
    """
    candidates_df = edges_df.filter("src <> dst OR frauds > 0")
    for seed in count():
        first_received_df = candidates_df.groupBy(*aliased_columns(src="dst")).agg(
            *aliased_columns(received="min(step)")
        )
        joined_df = lookup(
            candidates_df, first_received_df, ["src"], spread_by="dst, step", how="left"
        )
        pruned_df = scratch.store(
            joined_df.filter("frauds > 0 OR received <= step").drop("received")
        )
        if seed:
            scratch.release(candidates_df)
        candidates_df = pruned_df
        yield candidates_df, seed


def _iter_shortcut_edges(
    edges_df: DataFrame, seed: int, scratch: ScratchDir
) -> Iterator[DataFrame | None]:
    """Yield shortcut edges for paths of 2, 4, 8, ... transfers, at most one per `dst` and `step`.

    A path leaves `src` at step `departs` and reaches `dst` at `step`. Each round prepends the path
    that most recently arrived at its source, at step `fed`. This path doubling traverses long
    chains in few passes.
    """
    random_src_expr = f"min_by(src, xxhash64({seed}, src))"
    sampled_edges_df = scratch.store(
        edges_df.filter("src <> dst")
        .groupBy("dst", "step")
        .agg(*aliased_columns(src=random_src_expr))
    )
    events_df = sampled_edges_df.selectExpr(
        "*", "stack(2, dst, false, src, true) AS (account, leaves)"
    )
    with_last_arrival_df = with_running_aggregates(
        events_df,
        ["account"],
        ["step", "leaves", "dst"],
        fed=running_max("IF(leaves, NULL, step)"),
    )
    paths_df = scratch.store(
        with_last_arrival_df.filter("leaves").selectExpr(
            "src", "fed", "step AS departs", "dst", "step"
        )
    )
    # Cyclic paths could double forever, but a path longer than the edge count reaches nothing new.
    for _ in range(paths_df.count().bit_length()):
        suffixes_df = paths_df.filter("fed IS NOT NULL").selectExpr(
            "src AS via", "fed AS at", "dst", "step"
        )
        prefixes_df = paths_df.selectExpr(
            "src", "fed", "departs", "dst AS via", "step AS at"
        )
        doubled_df = lookup(
            suffixes_df, prefixes_df, ["via", "at"], spread_by="dst, step"
        ).drop("via", "at")
        next_paths_df, path_count = scratch.store_and_count(doubled_df)
        scratch.release(paths_df)
        paths_df = next_paths_df
        if not path_count:
            break
        yield paths_df
    scratch.release(sampled_edges_df, paths_df)
    yield None
