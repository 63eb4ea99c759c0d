WITH valid AS (${enriched_transactions}),
overall AS (
    SELECT type, amount_category, count(*) / (SELECT count(*) FROM valid) AS share
    FROM valid GROUP BY type, amount_category
),
batches AS (SELECT batch_id, count(*) AS valid_rows FROM valid GROUP BY ALL),
cells AS (SELECT batch_id, type, amount_category, count(*) AS n FROM valid GROUP BY ALL)
SELECT b.batch_id, valid_rows, (sum(abs(n / valid_rows - share)) + 1 - sum(share)) / 2 AS distance
FROM batches b
JOIN cells c ON b.batch_id IS NOT DISTINCT FROM c.batch_id
JOIN overall USING (type, amount_category)
GROUP BY b.batch_id, valid_rows
