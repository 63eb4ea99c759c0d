SELECT request_id, export_id, row_no, row_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY row_id) AS row_no
    FROM raw_transactions
) JOIN load_requests USING (export_id)
WHERE row_no - greatest(row_offset, 0) BETWEEN 1 AND row_limit
