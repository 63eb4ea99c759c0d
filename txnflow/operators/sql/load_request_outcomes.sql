WITH judged AS (
    SELECT request_id, is_append, count(row_id) AS rows_taken,
        count(*) FILTER (unfit_columns <> '') AS unfit_rows,
        CASE WHEN rows_taken = 0 THEN 'no_rows' WHEN unfit_rows > 0 THEN 'refused' ELSE 'loaded' END
            AS outcome
    FROM load_requests
    LEFT JOIN (${requested_rows}) USING (request_id)
    LEFT JOIN (${conform_raw_rows}) USING (row_id)
    GROUP BY request_id, is_append
), fillings AS (
    SELECT *, count(*) FILTER (outcome = 'loaded' AND NOT is_append) OVER (ORDER BY request_id)
        AS filling
    FROM judged
)
SELECT request_id, rows_taken, unfit_rows, outcome,
    (sum(CASE WHEN outcome = 'loaded' THEN rows_taken ELSE 0 END)
        OVER (PARTITION BY filling ORDER BY request_id))::BIGINT AS rows_after
FROM fillings
