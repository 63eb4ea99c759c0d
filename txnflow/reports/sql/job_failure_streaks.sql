WITH finished AS (
    SELECT *, lead(finished_at) OVER in_turn AS next_finish,
        row_number() OVER in_turn
            - row_number() OVER (PARTITION BY job_type, status ORDER BY finished_at, id) AS series
    FROM job_history
    WHERE status IN ('success', 'failed') AND finished_at IS NOT NULL
    WINDOW in_turn AS (PARTITION BY job_type ORDER BY finished_at, id)
)
SELECT job_type, first(id ORDER BY finished_at, id) AS first_job_id, count(*) AS failures,
       min(finished_at) AS first_failed_at, max(finished_at) AS last_failed_at,
       last(next_finish ORDER BY finished_at, id) AS recovered_at
FROM finished
WHERE status = 'failed'
GROUP BY job_type, series
