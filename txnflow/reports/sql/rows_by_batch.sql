SELECT batch_id, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, batch_id NULLS LAST) AS list_no
FROM staged_transactions
GROUP BY batch_id
