SELECT coalesce(started_at, finished_at)::DATE AS run_date, job_type, count(*) AS jobs,
    count(*) FILTER (status = 'success') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'success' AND rows_read = 0) AS empty_runs,
    coalesce(sum(rows_read) FILTER (status = 'success'), 0)::BIGINT AS rows_read,
    coalesce(sum(rows_written) FILTER (status = 'success'), 0)::BIGINT AS rows_written,
    avg(duration_sec) FILTER (status = 'success') AS mean_duration_sec,
    max(duration_sec) FILTER (status = 'success') AS max_duration_sec
FROM job_history
GROUP BY run_date, job_type
