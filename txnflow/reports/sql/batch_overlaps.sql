WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id) AS transactions
    FROM (SELECT DISTINCT batch_id, ${business_columns} FROM staged_transactions)
)
SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, count(*) AS shared_transactions,
       a.transactions AS transactions_a, b.transactions AS transactions_b
FROM held a JOIN held b USING (${business_columns})
WHERE a.batch_id < b.batch_id
GROUP BY ALL
