-- What appending every export adds to the staged table, without the stamps, which are new each time.
WITH conformed AS (${conform_raw_rows})
SELECT (SELECT coalesce(max(id), 0) FROM staged_transactions)
           + row_number() OVER (ORDER BY export_id, row_id) AS id,
       ${business_columns}
FROM conformed
WHERE export_id NOT IN (SELECT export_id FROM conformed WHERE unfit_columns <> '')
