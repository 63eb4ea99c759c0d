"""Constants and expressions for transaction types, time steps and amount buckets."""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import pairwise

from txnflow.functions.expressions import any_of, text

# Valid transaction types.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Amount bucket labels, and the inclusive lower bound of each bucket after the first.
AMOUNT_LABELS = ("Small", "Medium", "Large", "Massive")
AMOUNT_BOUNDARIES = (1000, 10000, 200000)

# A step is one hour.
STEPS_PER_DAY = 24

_MAX_STEP_RANGES = 32


def step_to_hour(step: str = "step", period: int = STEPS_PER_DAY) -> str:
    """Convert a step to the hour of day. Step 24 is hour 0 of day 1."""
    return f"pmod({step}, {period})"


def step_to_day(step: str = "step", period: int = STEPS_PER_DAY) -> str:
    """Convert a step to a zero-based day index."""
    return f"floor(({step}) / {period})"


def day_range_predicate(days: Iterable[int], margin: int = 0) -> str:
    """Build a pushdown-friendly predicate covering `days`, padded by `margin` steps.

    The number of `step` ranges is capped, so the predicate may also match other days.
    """
    ranges = []
    for day in sorted(days):
        first, last = (
            day * STEPS_PER_DAY - margin,
            (day + 1) * STEPS_PER_DAY - 1 + margin,
        )
        if ranges and (first <= ranges[-1][1] + 1 or len(ranges) == _MAX_STEP_RANGES):
            first, _ = ranges.pop()
        ranges.append((first, last))
    return any_of(
        ["false", *(f"step BETWEEN {first} AND {last}" for first, last in ranges)]
    )


def bucketize_amount(
    amount: str = "amount",
    boundaries: Sequence[int | Decimal] = AMOUNT_BOUNDARIES,
    labels: Sequence[str] = AMOUNT_LABELS,
) -> str:
    """Map an amount to its bucket label. An amount on a boundary falls in the higher bucket."""
    if not boundaries or len(labels) != len(boundaries) + 1:
        raise ValueError(
            "amount bands need at least one edge, and one more label than edges"
        )
    if any(low >= high for low, high in pairwise(boundaries)):
        raise ValueError(f"band edges must rise: {boundaries}")
    when_clauses = (
        f"WHEN {amount} < {boundary} THEN {text(label)}"
        for boundary, label in zip(boundaries, labels)
    )
    return f"CASE {' '.join(when_clauses)} ELSE {text(labels[-1])} END"
