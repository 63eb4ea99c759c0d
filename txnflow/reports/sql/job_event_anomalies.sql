SELECT event_id, job_id,
       lag(status) OVER (PARTITION BY job_id ORDER BY event_time, event_id) AS previous_status,
       status, event_time
FROM (SELECT DISTINCT * FROM job_events)
QUALIFY CASE WHEN previous_status IS NULL THEN status <> 'queued'
             WHEN previous_status = 'queued' THEN status NOT IN ('running', 'failed')
             WHEN previous_status = 'running' THEN status NOT IN ('success', 'failed')
             ELSE true END
