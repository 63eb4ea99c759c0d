WITH loaded AS (
    SELECT * FROM load_requests JOIN (${load_request_outcomes}) USING (request_id)
    WHERE outcome = 'loaded'
), lasting AS (
    SELECT * FROM loaded l
    WHERE NOT EXISTS (FROM loaded later WHERE later.request_id > l.request_id AND NOT later.is_append)
)
SELECT row_number() OVER (ORDER BY request_id, row_id) AS id, ${business_columns},
       batch_id, requested_at AS loaded_at
FROM lasting
JOIN (${requested_rows}) USING (request_id)
JOIN (${conform_raw_rows}) USING (row_id)
