SELECT lookup_id, job_id,
    CASE WHEN length(job_id) <> 36 THEN 'invalid' WHEN id IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    h.* EXCLUDE (id)
FROM status_requests LEFT JOIN job_history h ON id = job_id AND length(id) = 36
