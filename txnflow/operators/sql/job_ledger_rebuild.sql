SELECT job_id AS id,
    first(job_type ORDER BY event_time, event_id) FILTER (e.status = 'queued') AS job_type,
    coalesce(last(e.status ORDER BY event_time, event_id) FILTER (e.status <> 'queued'), 'queued')
        AS status,
    max(event_time) FILTER (e.status = 'running') AS started_at,
    max(event_time) FILTER (e.status IN ('success', 'failed')) AS finished_at,
    last(duration_sec ORDER BY event_time, event_id) FILTER (e.status = 'success') AS duration_sec,
    last(rows_read ORDER BY event_time, event_id) FILTER (e.status = 'success') AS rows_read,
    last(rows_written ORDER BY event_time, event_id) FILTER (e.status = 'success') AS rows_written,
    last(error_text ORDER BY event_time, event_id) FILTER (e.status = 'failed') AS error_text
FROM job_events e
WHERE e.status IN ('queued', 'running', 'success', 'failed')
GROUP BY job_id
