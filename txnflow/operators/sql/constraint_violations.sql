WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (batch_id, loaded_at))) FROM staged_transactions)
    ON COLUMNS(*)
)
SELECT name || ' is null' AS violation, value AS row_count FROM nulls
UNION ALL SELECT 'type is too long', count(*) FROM staged_transactions WHERE length(type) > 32
UNION ALL SELECT 'nameorig is too long', count(*) FROM staged_transactions WHERE length(nameorig) > 64
UNION ALL SELECT 'namedest is too long', count(*) FROM staged_transactions WHERE length(namedest) > 64
UNION ALL SELECT 'batch_id is too long', count(*) FROM staged_transactions WHERE length(batch_id) > 64
UNION ALL SELECT 'id is repeated', count(id) - count(DISTINCT id) FROM staged_transactions
