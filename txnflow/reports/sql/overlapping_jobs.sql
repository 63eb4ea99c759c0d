WITH runs AS (SELECT * FROM job_history WHERE started_at < finished_at)
SELECT a.id, a.job_type, count(*) AS overlap_count,
       count(*) FILTER (a.job_type = b.job_type) AS same_type_count
FROM runs a JOIN runs b ON a.started_at < b.finished_at AND b.started_at < a.finished_at
WHERE a.id <> b.id
GROUP BY a.id, a.job_type
