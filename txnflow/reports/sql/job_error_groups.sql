SELECT trim(regexp_replace(split_part(coalesce(error_text, ''), chr(10), 1), '[0-9]+', '#', 'g'), ' ')
        AS signature,
    count(*) AS failures, count(*) - count(started_at) AS never_started,
    min(finished_at) AS first_seen, max(finished_at) AS last_seen, min(id) AS example_id
FROM job_history
WHERE status = 'failed'
GROUP BY signature
