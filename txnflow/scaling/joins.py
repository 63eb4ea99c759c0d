"""Skew-aware joins that detect and salt hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnflow.scaling.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    fits_single_split,
    get_min_split_rows,
    get_split_count,
)
from txnflow.sources.literal import create_literal_df

SAMPLED_ROWS_PER_SPLIT = 50

# The stored size of an index with one row per file, for about a million files.
INDEX_BROADCAST_BYTES = 64 * 2**20

_HOT_KEYS_SCHEMA = StructType().add("_key_hash", "long").add("_pieces", "long")
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class SkewedKey:
    """A join key whose hot values are detected once in `rows` and reused across joins.

    `spread_by` is an expression that varies among rows with the same key, such as an id. The salt
    is derived from its hash, so a retried task sends every row to the same partition.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], spread_by: str) -> None:
        self._rows = rows
        self._columns = list(columns)
        self._spread_by = spread_by

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform a skew-aware equivalent of `rows.join(lookup_df, columns, how)`.

        If one side is small, Spark broadcasts it. Otherwise each hot key is salted across as many
        tasks as it needs, and only the `lookup_df` rows for that key are replicated.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(f"the join type must be one of {_JOIN_TYPES}, not {how!r}")
        is_broadcast = (how == "inner" and self._is_small) or fits_broadcast(lookup_df)
        if is_broadcast or self._hot_keys is None:
            return rows.join(lookup_df, self._columns, how)
        salted_df, replicated_df = self.salt(rows, lookup_df, "_salt")
        return salted_df.join(replicated_df, [*self._columns, "_salt"], how).drop(
            "_salt"
        )

    def salt(
        self, rows: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys of `rows` and replicate matching `other_df` rows once per salt."""
        if self._hot_keys is None:
            return rows.withColumn(salt_col, F.lit(0)), other_df.withColumn(
                salt_col, F.lit(0)
            )
        return (
            self._salted(
                rows,
                salt_col,
                f"pmod(xxhash64({self._spread_by}), coalesce(_pieces, 1))",
            ),
            self._salted(
                other_df, salt_col, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
            ),
        )

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self._rows)

    @cached_property
    def _hash(self) -> str:
        # Equal values of different types hash differently, so cast both sides to the same types.
        dtypes = dict(self._rows.dtypes)
        return f"xxhash64({', '.join(f'try_cast({c} AS {dtypes[c]})' for c in self._columns)})"

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The keys that need more than one split, or None if there are none.

        There are always fewer such keys than `get_split_count`. Sampling only affects how rows are
        partitioned, never the join result.
        """
        if fits_single_split(self._rows):
            return None
        spark = self._rows.sparkSession
        num_splits = get_split_count(spark)
        min_split_rows = get_min_split_rows(spark)
        fraction = min(1.0, SAMPLED_ROWS_PER_SPLIT / min_split_rows)
        sample_df = self._rows.sample(fraction, seed=0).selectExpr(
            f"{self._hash} AS _key_hash"
        )
        counts_df = sample_df.rollup("_key_hash").count().orderBy(F.desc("count"))
        key_counts = dict(counts_df.limit(num_splits + 1).collect())
        samples_per_split = max(
            key_counts.pop(None, 0) / num_splits, min_split_rows * fraction
        )
        hot_keys = [
            {"_key_hash": key_hash, "_pieces": math.ceil(count / samples_per_split)}
            for key_hash, count in key_counts.items()
            if count > samples_per_split
        ]
        return (
            F.broadcast(create_literal_df(spark, _HOT_KEYS_SCHEMA, hot_keys))
            if hot_keys
            else None
        )

    def _salted(self, rows: DataFrame, salt_col: str, salt_expr: str) -> DataFrame:
        return (
            rows.withColumn("_key_hash", F.expr(self._hash))
            .join(self._hot_keys, "_key_hash", "left")
            .withColumn(salt_col, F.expr(salt_expr))
            .drop("_key_hash", "_pieces")
        )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, salting hot keys to avoid skew."""
    return SkewedKey(rows, on, spread_by).join(rows, lookup_df, how)


def join_index(
    rows: DataFrame, index_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform an inner `lookup` against a materialized index with one row per file or split.

    The index gets a higher broadcast threshold than other tables, to avoid shuffling all of `rows`.
    """
    if estimate_size_bytes(index_df) <= INDEX_BROADCAST_BYTES:
        return rows.join(F.broadcast(index_df), list(on))
    return lookup(rows, index_df, on, spread_by)


def join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides."""
    if fits_broadcast(left_df) or fits_broadcast(right_df):
        return left_df.join(right_df, list(on))
    left_key = SkewedKey(left_df, on, spread_by[0])
    right_key = SkewedKey(right_df, on, spread_by[1])
    left_df, right_df = left_key.salt(left_df, right_df, "_left_salt")
    right_df, left_df = right_key.salt(right_df, left_df, "_right_salt")
    return left_df.join(right_df, [*on, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )
