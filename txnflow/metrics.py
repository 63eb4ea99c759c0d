"""Row counts observed during the write, so they need no extra scan and always match the output."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

Sink = Callable[[DataFrame], None]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunMetrics:
    """Row counts and duration of one job run."""

    rows_read: int
    rows_written: int
    duration_sec: Decimal


class Stopwatch:
    """Measures a run's elapsed time, starting when the stopwatch is created."""

    def __init__(self) -> None:
        self._started = time.monotonic()

    def metrics(self, rows_read: int, rows_written: int) -> RunMetrics:
        seconds = Decimal(f"{time.monotonic() - self._started:.2f}")
        return RunMetrics(rows_read, rows_written, seconds)


def get_observed_metrics(observation: Observation) -> dict | None:
    """Return the observed metrics, or None if they were lost when Spark pruned an empty stage."""
    return observation.get if observation._jo.getRow().size() else None


def write_and_count(df: DataFrame, sink: Sink) -> int:
    """Write `df` to `sink`, which must not shuffle it, and return the row count.

    The count is observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    sink(df.observe(observation, F.expr("count(*) AS row_count")))
    return observation.get["row_count"]


def run_with_metrics(df: DataFrame, transform: Transform, sink: Sink) -> RunMetrics:
    """Apply a row-wise `transform` and write the result, counting input and output in one scan."""
    stopwatch = Stopwatch()
    read_observation = Observation()
    rows_written = write_and_count(
        transform(df.observe(read_observation, F.expr("count(*) AS row_count"))), sink
    )
    return stopwatch.metrics(read_observation.get["row_count"], rows_written)
