SELECT 'staged' AS table_name, count(*) AS row_count FROM staged_transactions
UNION ALL SELECT 'snapshot', count(*) FROM (${valid_transactions})
UNION ALL SELECT 'incremental', count(*) FROM (${replayed_step_marks}) WHERE was_read AND ${is_valid}
