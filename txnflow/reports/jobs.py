"""Health reports for the publishing jobs, built from job history and status events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnflow.functions.expressions import (
    descending_time_key,
    aliased_columns,
    seconds_between,
    texts,
)
from txnflow.scaling.running import (
    previous_row,
    running_min,
    running_sum,
    with_running_aggregates,
)
from txnflow.sources.scratch import materialize_unless_small

_IS_VALID_TRANSITION = """CASE status
    WHEN 'queued' THEN previous_status IS NULL
    WHEN 'running' THEN previous_status = 'queued'
    WHEN 'success' THEN previous_status = 'running'
    WHEN 'failed' THEN previous_status IN ('queued', 'running')
END"""


def summarize_run_outcomes(history_df: DataFrame, job_ids: Sequence[str]) -> DataFrame:
    """Return each job's outcome and which fields are populated, numbered in `job_ids` order."""
    job_ids_expr = f"array({texts(job_ids)})"
    return history_df.filter(f"array_contains({job_ids_expr}, id)").selectExpr(
        f"int(array_position({job_ids_expr}, id)) AS run_no",
        "job_type",
        "status",
        "rows_read",
        "rows_written",
        "(started_at <= finished_at) IS TRUE AS has_times",
        "duration_sec IS NOT NULL AS has_duration",
        "error_text IS NOT NULL AS has_error",
    )


def job_daily_stats(history_df: DataFrame) -> DataFrame:
    """Count jobs and outcomes per day and job type, with rows and durations of successful runs."""
    success_filter = "FILTER (WHERE status = 'success')"
    agg_exprs = aliased_columns(
        jobs="count(*)",
        succeeded="count_if(status = 'success')",
        failed="count_if(status = 'failed')",
        empty_runs="count_if(status = 'success' AND rows_read = 0)",
        rows_read=f"coalesce(sum(rows_read) {success_filter}, 0)",
        rows_written=f"coalesce(sum(rows_written) {success_filter}, 0)",
        mean_duration_sec=(
            f"try_divide(double(sum(duration_sec) {success_filter}), count(duration_sec) {success_filter})"
        ),
        max_duration_sec=f"max(duration_sec) {success_filter}",
    )
    run_date = aliased_columns(run_date="date(coalesce(started_at, finished_at))")
    return history_df.groupBy(*run_date, "job_type").agg(*agg_exprs)


def job_error_groups(history_df: DataFrame) -> DataFrame:
    """Group failures by the first line of their error, with every number replaced by '#'."""
    first_line_expr = r"substring_index(coalesce(error_text, ''), '\n', 1)"
    agg_exprs = aliased_columns(
        failures="count(*)",
        never_started="count_if(started_at IS NULL)",
        first_seen="min(finished_at)",
        last_seen="max(finished_at)",
        example_id="min(id)",
    )
    signature = aliased_columns(
        signature=f"trim(regexp_replace({first_line_expr}, '[0-9]+', '#'))"
    )
    return history_df.filter("status = 'failed'").groupBy(*signature).agg(*agg_exprs)


def job_failure_streaks(history_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per job type, with its recovery time."""
    finished_df = history_df.filter(
        "status IN ('success', 'failed') AND finished_at IS NOT NULL"
    )
    cumulative_df = with_running_aggregates(
        finished_df.selectExpr(
            "id", "job_type", "finished_at", "status = 'failed' AS failed"
        ),
        ["job_type"],
        ["finished_at", "id"],
        successes=running_sum("int(NOT failed)"),
    )
    agg_exprs = aliased_columns(
        first_job_id="min_by(id, struct(finished_at, id)) FILTER (WHERE failed)",
        failures="count_if(failed)",
        first_failed_at="min(finished_at) FILTER (WHERE failed)",
        last_failed_at="max(finished_at) FILTER (WHERE failed)",
        recovered_at="max(finished_at) FILTER (WHERE NOT failed)",
    )
    # Gaps and islands: a streak and the success that ends it share the same prior success count.
    streak_key = aliased_columns(series="successes - int(NOT failed)")
    return (
        cumulative_df.groupBy(*streak_key, "job_type")
        .agg(*agg_exprs)
        .filter("failures > 0")
        .drop("series")
    )


def overlapping_jobs(history_df: DataFrame) -> DataFrame:
    """Return jobs that ran concurrently with others, with overall and same-type overlap counts.

    Uses a sweep line to avoid a self-join. A job's overlap count is the number of jobs that start
    before it finishes, minus those already finished when it starts, minus itself. Both counts are
    running totals ordered by time.
    """
    endpoints_df = (
        history_df.filter("started_at < finished_at")
        .selectExpr(
            "id",
            "job_type",
            "stack(2, started_at, true, finished_at, false) AS (time, is_start)",
        )
        .selectExpr("*", "explode(array(NULL, job_type)) AS among_type")
    )
    cumulative_df = with_running_aggregates(
        endpoints_df,
        ["among_type"],
        ["time", "is_start", "id"],
        started=running_sum("int(is_start)"),
        finished=running_sum("int(NOT is_start)"),
    )
    overlap_expr = "sum(IF(is_start, -finished, started - 1))"
    agg_exprs = aliased_columns(
        overlap_count=f"{overlap_expr} FILTER (WHERE among_type IS NULL)",
        same_type_count=f"{overlap_expr} FILTER (WHERE among_type IS NOT NULL)",
    )
    return (
        cumulative_df.groupBy("id", "job_type")
        .agg(*agg_exprs)
        .filter("overlap_count > 0")
    )


def job_event_anomalies(events_df: DataFrame) -> DataFrame:
    """Return the events that are not a valid transition from the job's previous status."""
    deduplicated_df = events_df.select(
        "event_id", "job_id", "status", "event_time"
    ).distinct()
    lagged_df = with_running_aggregates(
        materialize_unless_small(deduplicated_df),
        ["job_id"],
        ["event_time", "event_id"],
        before=previous_row("status"),
    )
    return lagged_df.selectExpr(
        "event_id", "job_id", "before.status AS previous_status", "status", "event_time"
    ).filter(f"{_IS_VALID_TRANSITION} IS NOT TRUE")


def batch_publish_lag(staged_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the lag from each batch's load until a subsequent full snapshot first succeeds."""
    batches_df = (
        staged_df.filter("batch_id IS NOT NULL AND loaded_at IS NOT NULL")
        .groupBy("batch_id")
        .agg(*aliased_columns(time="max(loaded_at)"))
    )
    snapshots_df = (
        history_df.filter("job_type = 'full' AND status = 'success'")
        .filter("started_at IS NOT NULL AND finished_at IS NOT NULL")
        .selectExpr("started_at AS time", "struct(finished_at, id) AS job")
    )
    # In descending time order, a batch follows exactly the snapshots that could have published it.
    timeline_df = with_running_aggregates(
        materialize_unless_small(
            batches_df.unionByName(snapshots_df, allowMissingColumns=True)
        ),
        group_by=[],
        order_by=[descending_time_key("time"), "batch_id", "job.id"],
        publisher=running_min("job"),
    )
    return timeline_df.filter("batch_id IS NOT NULL").selectExpr(
        "batch_id",
        "time AS loaded_at",
        "publisher.id AS job_id",
        "publisher.finished_at AS published_at",
        f"double({seconds_between('time', 'publisher.finished_at')}) AS lag_sec",
    )
