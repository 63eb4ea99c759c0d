WITH judged AS (
    SELECT *, greatest(max(started_at) OVER (), max(finished_at) OVER ()) AS latest,
           status = 'running' AND started_at < latest - INTERVAL 24 HOURS AS stale
    FROM job_history
)
SELECT * EXCLUDE (latest, stale) REPLACE (
    CASE WHEN stale THEN 'failed' ELSE status END AS status,
    CASE WHEN stale THEN latest ELSE finished_at END AS finished_at,
    CASE WHEN stale THEN 'abandoned' ELSE error_text END AS error_text)
FROM judged
