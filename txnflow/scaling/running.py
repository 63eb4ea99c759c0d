"""Row numbers, running totals and lag values over groups of any size.

A standard window function sends a whole group to one task. This module instead range-partitions
the rows into blocks of roughly equal size, using sampled boundaries. Each task evaluates the window
on one block, and a group that spans blocks is merged with the prefix aggregate of its earlier
blocks. The boundaries are literals in the query plan, so task retries are deterministic, and the
result is exact for any choice of boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from txnflow.functions.expressions import all_of, aliased_columns, text
from txnflow.scaling.sizing import (
    fits_single_split,
    get_min_split_rows,
    get_shuffle_partitions,
)

MAX_BLOCK_ROWS = 4_000_000
MAX_BLOCKS = 2**16
SAMPLED_ROWS_PER_BLOCK = 256
MAX_SAMPLED_ROWS = 2**20


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a group.

    `fold` is the aggregate function. `merge` is a SQL template that combines the aggregate of the
    earlier blocks (`{carried}`) with that of the current block (`{own}`). `inclusive` controls
    whether the window frame includes the current row.
    """

    value: str
    fold: str
    merge: str
    inclusive: bool = True

    def over(self, window_spec: str) -> str:
        frame_end = "CURRENT ROW" if self.inclusive else "1 PRECEDING"
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"{self.fold}({self.value}) OVER ({window_spec} {frame})"

    def block_total(self) -> str:
        if self.fold == "last":
            return f"max_by({self.value}, _place)"
        return f"{self.fold}({self.value})"


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum("1")


def running_sum(value: str) -> RunningAggregate:
    """Return the sum of `value` up to and including the current row."""
    return RunningAggregate(
        value, "sum", "coalesce({carried} + {own}, {carried}, {own})"
    )


def running_min(value: str) -> RunningAggregate:
    """Return the minimum non-null `value` up to and including the current row."""
    return RunningAggregate(value, "min", "least({carried}, {own})")


def running_max(value: str, inclusive: bool = True) -> RunningAggregate:
    """Return the running maximum non-null `value`, including the current row if `inclusive`."""
    return RunningAggregate(value, "max", "greatest({carried}, {own})", inclusive)


def previous_row(*columns: str) -> RunningAggregate:
    """Return a struct of `columns` from the previous row, or null for the first row of a group."""
    return RunningAggregate(
        f"struct({', '.join(columns)})", "last", "coalesce({own}, {carried})", False
    )


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each group in the given order.

    The `order_by` expressions sort ascending, nulls first, and must uniquely identify each row
    within its group. If `group_by` is empty, the whole table is one group. `rows` is scanned more
    than once, so materialize it first if it is expensive to compute.
    """
    sort_key = _place(group_by, order_by)
    boundaries = (
        None
        if fits_single_split(rows)
        else _sample_block_boundaries(rows.select(*aliased_columns(_place=sort_key)))
    )
    if boundaries is None:
        window_spec = _window_spec_sql(group_by, order_by)
        return rows.select(
            "*",
            *aliased_columns(
                **{name: agg.over(window_spec) for name, agg in aggregates.items()}
            ),
        )

    keyed_df = rows.select("*", *aliased_columns(_place=sort_key))
    # Leading with a hash lets the sort resolve most comparisons from the eight-byte prefix alone.
    window_spec = _window_spec_sql(
        [f"xxhash64({_piece(group_by)})", "_block", *group_by], order_by
    )
    local_exprs = {
        f"_own_{name}": agg.over(window_spec) for name, agg in aggregates.items()
    }
    local_aggs_df = (
        boundaries.with_block(keyed_df)
        .drop("_place")
        .repartitionById(boundaries.block_count, "_block")
        .select("*", *aliased_columns(**local_exprs))
    )
    # Only a block's first and last groups can span a boundary: at most 2 * MAX_BLOCKS rows.
    prefix_aggs_df = _compute_prefix_aggregates(
        boundaries.with_block(boundaries.cut_groups(keyed_df, group_by)),
        group_by,
        aggregates,
    )
    merged_exprs = {
        name: agg.merge.format(carried=f"_carried_{name}", own=f"_own_{name}")
        for name, agg in aggregates.items()
    }
    return local_aggs_df.join(
        F.broadcast(prefix_aggs_df), F.expr(f"_piece = {_piece(group_by)}"), "left"
    ).select(*rows.columns, *aliased_columns(**merged_exprs))


@dataclass(frozen=True)
class _BlockBoundaries:
    """The ordered, JSON-encoded sort keys at which new blocks begin. There are 2 ** n - 1."""

    places: list[str]
    place_type: StructType

    @property
    def block_count(self) -> int:
        return len(self.places) + 1

    def with_block(self, keyed_df: DataFrame) -> DataFrame:
        """Add `_block` by binary search: each step splits every block at its middle boundary."""
        keyed_df = keyed_df.withColumn("_block", F.lit(0))
        stride = self.block_count
        while stride > 1:
            midpoint_expr = (
                f"{self._array(self.places[stride // 2 - 1 :: stride])}[_block]"
            )
            keyed_df = keyed_df.withColumn(
                "_block", F.expr(f"2 * _block + int(_place >= {midpoint_expr})")
            )
            stride //= 2
        return keyed_df

    def cut_groups(self, rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
        """Filter `rows` to the groups that contain a block boundary."""
        if not group_by:
            return rows
        boundaries_df = rows.sparkSession.sql(
            f"SELECT explode({self._array(self.places)}) AS _cut"
        )
        join_condition = all_of(
            f"{column} <=> _cut.f{i}" for i, column in enumerate(group_by)
        )
        return rows.join(
            F.broadcast(boundaries_df), F.expr(join_condition), "left_semi"
        )

    def _array(self, sort_keys: list[str]) -> str:
        array_type = ArrayType(self.place_type).simpleString()
        return f"from_json({text('[' + ','.join(sort_keys) + ']')}, {text(array_type)})"


def _sample_block_boundaries(sort_keys_df: DataFrame) -> _BlockBoundaries | None:
    """Pick evenly spaced boundaries from a bounded sample; return None if one block is enough."""
    spark = sort_keys_df.sparkSession
    row_count = sort_keys_df.count()
    target_blocks = max(get_shuffle_partitions(spark), row_count / MAX_BLOCK_ROWS)
    capped_blocks = min(
        target_blocks, row_count / get_min_split_rows(spark), MAX_BLOCKS
    )
    if capped_blocks <= 1:
        return None
    num_blocks = 2 ** math.ceil(math.log2(capped_blocks))
    sample_size = min(num_blocks * SAMPLED_ROWS_PER_BLOCK, MAX_SAMPLED_ROWS)
    timestamp_format = text("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    boundary_rows = (
        sort_keys_df.sample(min(1.0, sample_size / row_count), seed=0)
        .selectExpr("sort_array(collect_list(_place)) AS sample")
        .filter("size(sample) > 0")
        .selectExpr(f"""transform(sequence(1L, {num_blocks - 1}), block -> to_json(
                sample[int(size(sample) * block DIV {num_blocks})],
                map('timestampNTZFormat', {timestamp_format})
            ))""")
        .collect()
    )
    return (
        _BlockBoundaries(boundary_rows[0][0], sort_keys_df.schema["_place"].dataType)
        if boundary_rows
        else None
    )


def _compute_prefix_aggregates(
    keyed_df: DataFrame,
    group_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For each block of a group, aggregate all of that group's earlier blocks."""
    total_exprs = {
        f"_total_{name}": agg.block_total() for name, agg in aggregates.items()
    }
    window_spec = _window_spec_sql(group_by, ["_block"])
    prefix_exprs = {
        f"_carried_{name}": RunningAggregate(
            f"_total_{name}", agg.fold, agg.merge, False
        ).over(window_spec)
        for name, agg in aggregates.items()
    }
    block_totals_df = keyed_df.groupBy("_block", *group_by).agg(
        *aliased_columns(**total_exprs)
    )
    return block_totals_df.select(
        *aliased_columns(_piece=_piece(group_by), **prefix_exprs)
    )


def _place(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    fields = (f"{value} AS f{i}" for i, value in enumerate([*group_by, *order_by]))
    return f"struct({', '.join(fields)})"


def _piece(group_by: Sequence[str]) -> str:
    return f"struct({', '.join(['_block', *group_by])})"


def _window_spec_sql(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_by)} " if group_by else ""
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"
