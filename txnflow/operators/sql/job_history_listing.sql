SELECT row_number() OVER (ORDER BY started_at DESC NULLS FIRST, id) AS list_no, * FROM job_history
