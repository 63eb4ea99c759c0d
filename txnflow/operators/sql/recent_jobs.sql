SELECT row_number() OVER (ORDER BY coalesce(started_at, finished_at) DESC NULLS LAST, id) AS list_no, *
FROM job_history
QUALIFY list_no <= 20
