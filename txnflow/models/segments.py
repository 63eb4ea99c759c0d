"""K-means segmentation of sending accounts by their transaction type distribution."""

import logging

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns, text
from txnflow.functions.transactions import TRANSACTION_TYPES
from txnflow.operators.validate import filter_valid_staged
from txnflow.sources.scratch import ScratchDir, materialize_unless_small

log = logging.getLogger(__name__)

SHARE_COLUMNS = tuple(f"{txn_type.lower()}_share" for txn_type in TRANSACTION_TYPES)

# Each account is initially assigned to the segment of its largest share among these four. Every
# iteration improves on that assignment, and the result does not depend on a random seed.
INITIAL_CENTROID_COLUMNS = (
    "cash_in_share",
    "cash_out_share",
    "payment_share",
    "transfer_share",
)

# K-means has converged when an iteration would reassign at most this fraction of the accounts.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 100

Centroid = list[float]


def account_segments(staged: DataFrame) -> DataFrame:
    """Compute each sender's share of every transaction type and assign one of four segments."""
    scratch = ScratchDir(staged.sparkSession)
    share_exprs = {
        column: f"count_if(type = {text(txn_type)}) / count(*)"
        for column, txn_type in zip(SHARE_COLUMNS, TRANSACTION_TYPES)
    }
    accounts = scratch.store(
        filter_valid_staged(staged)
        .groupBy(*aliased_columns(account="nameorig"))
        .agg(*aliased_columns(row_count="count(*)", **share_exprs))
    )
    profiles = materialize_unless_small(
        accounts.groupBy(*SHARE_COLUMNS).count(), scratch
    )
    return accounts.select("*", *aliased_columns(segment=_fit_kmeans(profiles)))


def _fit_kmeans(profiles: DataFrame) -> str:
    """Fit k-means on distinct profiles weighted by `count`, and return SQL assigning a segment."""
    segment_sql = _argmin_sql([f"-{column}" for column in INITIAL_CENTROID_COLUMNS])
    previous_sql, previous_is_complete = "-1", False
    means_sql = ", ".join(
        f"sum({column} * count) / sum(count)" for column in SHARE_COLUMNS
    )
    for _ in range(MAX_ITERATIONS):
        aggregates = aliased_columns(
            centre=f"array({means_sql})",
            accounts="sum(count)",
            moved=f"sum(IF(segment = {previous_sql}, 0, count))",
        )
        assigned = profiles.select("*", *aliased_columns(segment=segment_sql))
        clusters = sorted(assigned.groupBy("segment").agg(*aggregates).collect())
        num_reassigned, num_accounts = (
            sum(row[name] for row in clusters) for name in ("moved", "accounts")
        )
        if (
            previous_is_complete
            and num_reassigned <= CONVERGENCE_TOLERANCE * num_accounts
        ):
            return previous_sql
        if not clusters:
            return segment_sql
        centroids = _reseed_empty_segments(profiles, [row.centre for row in clusters])
        previous_sql = segment_sql
        previous_is_complete = len(centroids) == len(clusters)
        segment_sql = _argmin_sql(
            [_squared_distance_sql(centroid) for centroid in centroids]
        )
    log.warning("the segments had not settled after %d updates", MAX_ITERATIONS)
    return segment_sql


def _reseed_empty_segments(
    profiles: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Reseed each empty segment with the profile farthest from its nearest centroid."""
    while 0 < len(centroids) < len(INITIAL_CENTROID_COLUMNS):
        min_distance_sql = (
            f"array_min(array({', '.join(map(_squared_distance_sql, centroids))}))"
        )
        candidates = profiles.selectExpr(
            f"{min_distance_sql} AS gap", *SHARE_COLUMNS
        ).filter("gap > 1e-24")
        farthest = candidates.orderBy(candidates.columns, ascending=False).first()
        if farthest is None:
            break
        centroids = [*centroids, list(farthest[1:])]
    return centroids


def _squared_distance_sql(centre: Centroid) -> str:
    return " + ".join(
        f"pow({column} - {value!r}D, 2)" for column, value in zip(SHARE_COLUMNS, centre)
    )


def _argmin_sql(expressions: list[str]) -> str:
    candidates = (
        f"struct({expr} AS value, {i} AS place)" for i, expr in enumerate(expressions)
    )
    return f"array_min(array({', '.join(candidates)})).place"
