SELECT row_number() OVER (ORDER BY export_id, row_id) AS id, export_id, row_id
FROM raw_transactions
