WITH batches AS (
    SELECT batch_id, max(loaded_at) AS loaded_at
    FROM staged_transactions
    WHERE batch_id IS NOT NULL AND loaded_at IS NOT NULL
    GROUP BY batch_id
), snapshots AS (
    SELECT * FROM job_history
    WHERE job_type = 'full' AND status = 'success' AND finished_at IS NOT NULL
)
SELECT batch_id, loaded_at, id AS job_id, finished_at AS published_at,
       (epoch_us(finished_at) - epoch_us(loaded_at)) / 1e6 AS lag_sec
FROM batches LEFT JOIN snapshots ON started_at >= loaded_at
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY finished_at, id) = 1
