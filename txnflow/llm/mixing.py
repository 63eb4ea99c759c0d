"""Interleave data sources into one training order using time-varying mixture weights.

A source's schedule lists its weights at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation between them. The integral of the whole schedule determines how
many words the source supplies, and the integral up to a point is the cumulative demand at that
point. Each document is placed where the cumulative demand reaches its midpoint.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txnflow.functions.expressions import aliased_columns, text
from txnflow.llm.corpus import WORD_PATTERN, unwrap_rows, wrap_rows
from txnflow.scaling.joins import SkewedKey
from txnflow.scaling.running import row_number, running_sum, with_running_aggregates
from txnflow.scaling.sizing import MIN_SPLIT_ROWS_SETTING
from txnflow.session import default_settings
from txnflow.sources.scratch import ScratchDir, materialize

_DOCUMENT_KEY = "struct(doc_id, source, xxhash64(text) AS text_hash)"
# Null-safe join key: unlike the raw column, it also matches when the source is null.
_SOURCE_KEY = "coalesce('=' || source, '')"
# Decimal sums are deterministic regardless of task completion order.
_DECIMAL_WEIGHT = "CAST(weight AS DECIMAL(26,14))"


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The mix contains `share` times the corpus word count and uses each document at most
    `max_repeats` times. Any shortfall of a source under that limit is redistributed to the others
    by weight. `seed` shuffles the documents of each source, which determines the ones sampled in a
    final partial epoch.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_repeats < 1:
            raise ValueError(
                "the share cannot be negative, and max_repeats must be at least 1"
            )


DEFAULT_CONFIG = MixConfig()


def plan_mix(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each document's positions in the training order without shuffling any text.

    `schedules` has one row per source, with columns `source` and `schedule` (an array of weights);
    a single weight means a constant schedule. The result has one row per document: `doc_id`,
    `source`, `text_hash`, `size` in words, `source_size`, the source's `target` in words, the
    `positions` (0 to 1) of its occurrences and their total word count, `taken`. Documents are never
    split, so a source misses its target by at most half a document.

    A null source is treated like any other. Missing schedules and null or negative weights count
    as weight 0. Text that is null or has no words has size 0 and is never sampled. Rows with the
    same id, source and text count as one document. Other columns are not read, and the result is
    deterministic.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = materialize(
            docs.selectExpr(
                "doc_id",
                "source",
                "xxhash64(text) AS text_hash",
                f"{_SOURCE_KEY} AS source_key",
                f"bigint(coalesce(regexp_count(text, {text(WORD_PATTERN)}), 0)) AS size",
            ).distinct()
        )
        sources = scratch.store(
            doc_sizes.groupBy("source_key")
            .agg(*aliased_columns(source_size="sum(size)"))
            .join(_integrate_schedules(schedules), "source_key", "left")
        )
        targets = materialize(_with_targets(sources, config))

    random_order = [
        f"xxhash64({config.seed}, doc_id, text_hash)",
        "doc_id",
        "text_hash",
    ]
    # Sources are few and skewed, so always split them into even blocks, regardless of size.
    with default_settings(docs.sparkSession, {MIN_SPLIT_ROWS_SETTING: "1"}):
        cumulative = with_running_aggregates(
            doc_sizes, ["source_key"], random_order, words_up_to=running_sum("size")
        )
    midpoints_expr = f"""transform(
        sequence(0, {config.max_repeats - 1}), epoch -> epoch * source_size + words_up_to - size / 2
    )"""
    positions_expr = f"""transform(
        filter({midpoints_expr}, middle -> size > 0 AND middle < target),
        middle -> {_invert_cumulative_demand("middle / target * weight")}
    )"""
    return (
        SkewedKey(doc_sizes, ["source_key"], spread_by="doc_id")
        .join(cumulative, targets)
        .selectExpr("*", f"{positions_expr} AS positions")
        .select(
            "doc_id",
            "source",
            "text_hash",
            "size",
            "source_size",
            "target",
            "positions",
        )
        .selectExpr("*", "size * size(positions) AS taken")
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the training order planned by `plan_mix`, with one row per document occurrence.

    Rows keep all their columns and gain `position`, which overwrites any column of that name. They
    are range-partitioned and sorted by it, so the order is preserved across output files.
    """
    sampled = materialize(
        plan_mix(docs, schedules, config)
        .filter("taken > 0")
        .selectExpr("struct(doc_id, source, text_hash) AS key", "positions")
    )
    # The tie-breaker only matters for duplicates that differ in their non-key columns.
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY tie_breaker)"
    wrapped = wrap_rows(docs, _DOCUMENT_KEY)
    ordered = (
        wrapped.withColumn(
            "tie_breaker", wrapped["row"].dropFields("text").cast("string")
        )
        .selectExpr("row", "key", f"{row_number_expr} AS copy_number")
        .filter("copy_number = 1")
        .join(sampled, "key")
        .selectExpr("row", "key", "explode(positions) AS position")
        .orderBy("position", "key")
    )
    return unwrap_rows(ordered, position="position")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources of `docs`, sorted by code point with null last."""
    sources = materialize(docs.select("source").distinct())
    schedule_literals = ", ".join(
        f"array({', '.join(f'{w}D' for w in weights)})" for weights in schedules
    )
    return with_running_aggregates(
        sources, [], ["source IS NULL", "source"], place=row_number()
    ).selectExpr(
        "source",
        f"array({schedule_literals})[int((place - 1) % {len(schedules)})] AS schedule",
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's `knots`, cumulative integral per knot (`demand`) and total (`weight`)."""
    weights_expr = "transform(max(schedule), w -> greatest(nanvl(double(w), 0D), 0D))"
    trapezoid_area = "(knots[i - 1] + knots[i]) / 2 / (size(knots) - 1)"
    demand_expr = f"""aggregate(
        sequence(1, size(knots) - 1), array(0D),
        (sums, i) -> array_append(sums, element_at(sums, -1) + {trapezoid_area})
    )"""
    return (
        schedules.filter("size(schedule) > 0")
        .groupBy(*aliased_columns(source_key=_SOURCE_KEY))
        .agg(*aliased_columns(weights=weights_expr))
        .selectExpr(
            "source_key", "IF(size(weights) = 1, weights || weights, weights) AS knots"
        )
        .selectExpr("*", f"{demand_expr} AS demand")
        .selectExpr("*", "element_at(demand, -1) AS weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target`: the source's weight times a common scale factor, capped at its capacity.

    The factor is found by water-filling. Sources are exhausted in order of capacity / weight. Each
    source gives a candidate factor by assuming that all earlier sources are exhausted and the rest
    split the remaining words by weight. The largest candidate is the solution.
    """
    capacity = f"{config.max_repeats} * source_size"
    total_words, total_weight = sources.selectExpr(
        "sum(source_size)", f"sum({_DECIMAL_WEIGHT})"
    ).first()
    cumulative = with_running_aggregates(
        sources.filter(f"{_DECIMAL_WEIGHT} > 0"),
        [],
        [f"{capacity} / weight", "source_key"],
        supply_up_to=running_sum(capacity),
        weight_up_to=running_sum(_DECIMAL_WEIGHT),
    )
    remaining_words = (
        f"{config.share * (total_words or 0)}D - (supply_up_to - {capacity})"
    )
    remaining_weight = (
        f"double({total_weight or 0:f}BD - (weight_up_to - {_DECIMAL_WEIGHT}))"
    )
    (scale,) = cumulative.selectExpr(
        f"coalesce(max(({remaining_words}) / {remaining_weight}), 0D)"
    ).first()
    return sources.selectExpr(
        "*", f"least(double({capacity}), {scale!r}D * coalesce(weight, 0D)) AS target"
    )


def _invert_cumulative_demand(demand_expr: str) -> str:
    """Build SQL for the position where a source's cumulative demand reaches `demand_expr`.

    Weights are linear within a segment, so the position is the root of a quadratic.
    """
    num_segments = "(size(knots) - 1)"
    segment_index = f"least(size(filter(demand, reached -> reached <= {demand_expr})), {num_segments}) - 1"
    area = f"({demand_expr} - demand[i]) * {num_segments}"
    sqrt_discriminant = (
        f"sqrt(greatest(pow(knots[i], 2) + 2 * (knots[i + 1] - knots[i]) * {area}, 0D))"
    )
    segment_offset = (
        f"coalesce(try_divide(2 * {area}, knots[i] + {sqrt_discriminant}), 0D)"
    )
    return f"transform(array({segment_index}), i -> (i + {segment_offset}) / {num_segments})[0]"
