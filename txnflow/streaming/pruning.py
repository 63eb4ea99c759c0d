"""Prune a large history table to the rows that a micro-batch could match.

The history is written sorted by `step`, so Parquet min/max statistics enable data skipping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txnflow.functions.expressions import aliased_columns
from txnflow.functions.transactions import step_to_day, day_range_predicate
from txnflow.sources.scratch import ScratchDir

# Step-range pruning is skipped for batches with more distinct days than this.
MAX_LISTED_DAYS = 1000
# Observe at most a century of days, so outlier steps cannot grow the collected set without bound.
MAX_OBSERVED_DAY = 36_500
# Number of 64-bit words. With two million keys, about 85% of non-matching rows are still rejected.
BLOOM_FILTER_WORDS = 2**17
# Above this fill ratio, the Bloom filter would let most of the history through anyway.
MAX_BLOOM_FILL_RATIO = 0.9


def observe_batch_days(batch_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that collects the batch's distinct days, leaving the rows unchanged.

    The metrics come from the first action on the returned DataFrame, which must be a full scan.
    """
    day_expr = step_to_day()
    in_range = f"{day_expr} BETWEEN 0 AND {MAX_OBSERVED_DAY}"
    metric_exprs = aliased_columns(
        days=f"collect_set(IF({in_range}, {day_expr}, NULL))",
        is_complete=f"every({in_range})",
    )
    return batch_df.observe(observation, *metric_exprs)


def build_step_range_predicate(
    batch_df: DataFrame, margin: int = 0, noted: dict | None = None
) -> str:
    """Build a SQL predicate that covers every step within `margin` of any step in the batch.

    `noted` holds the metrics from `observe_batch_days`. If they are missing or incomplete, the
    batch is scanned for its distinct days.
    """
    if noted and noted["is_complete"]:
        days = noted["days"]
    else:
        day_rows = (
            batch_df.selectExpr(step_to_day())
            .distinct()
            .limit(MAX_LISTED_DAYS + 1)
            .collect()
        )
        days = [day for (day,) in day_rows]
    return "true" if len(days) > MAX_LISTED_DAYS else day_range_predicate(days, margin)


def prefilter_by_batch_keys(
    history_df: DataFrame,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Filter `history_df` to rows whose join key may be in the batch, before any shuffle.

    The keys are hashed into a blocked Bloom filter, where each sets three bits of one word, so the
    broadcast stays small regardless of batch size. There are no false negatives, but the caller's
    exact join must remove false positives. Building the filter eagerly scans the whole batch once.
    """
    key_hash = f"xxhash64({', '.join(key_columns)})"
    bit_masks = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    bloom_columns = aliased_columns(
        _word=f"pmod({key_hash}, {BLOOM_FILTER_WORDS})", _bits=" | ".join(bit_masks)
    )
    bloom_df, metrics = scratch.store_and_measure(
        batch_df.select(*bloom_columns)
        .groupBy("_word")
        .agg(*aliased_columns(_set_bits="bit_or(_bits)")),
        set_bits="coalesce(sum(bit_count(_set_bits)), 0)",
    )
    if metrics["set_bits"] > MAX_BLOOM_FILL_RATIO * 64 * BLOOM_FILTER_WORDS:
        return history_df
    bloom_df = F.broadcast(bloom_df.withColumnRenamed("_word", "_set_word"))
    might_contain = F.expr("_word = _set_word AND (_bits & _set_bits) = _bits")
    return (
        history_df.select("*", *bloom_columns)
        .join(bloom_df, might_contain, "left_semi")
        .drop("_word", "_bits")
    )
