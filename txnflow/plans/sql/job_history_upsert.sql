WITH feed AS (
    SELECT *
    FROM (${job_ledger_rebuild})
    JOIN (SELECT job_id AS id, list(status) AS seen FROM job_events GROUP BY job_id) USING (id)
)
SELECT id, coalesce(h.job_type, f.job_type) AS job_type,
    coalesce(nullif(f.status, 'queued'), h.status, 'queued') AS status,
    coalesce(f.started_at, h.started_at) AS started_at,
    coalesce(f.finished_at, h.finished_at) AS finished_at,
    CASE WHEN 'success' IN seen THEN f.duration_sec ELSE h.duration_sec END AS duration_sec,
    CASE WHEN 'success' IN seen THEN f.rows_read ELSE h.rows_read END AS rows_read,
    CASE WHEN 'success' IN seen THEN f.rows_written ELSE h.rows_written END AS rows_written,
    CASE WHEN 'failed' IN seen THEN f.error_text ELSE h.error_text END AS error_text
FROM job_history h FULL JOIN feed f USING (id)
WHERE h.status IS NOT NULL OR 'queued' IN seen
