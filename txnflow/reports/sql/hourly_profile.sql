SELECT transaction_hour, count(id) AS row_count, coalesce(sum(amount), 0) AS total_amount,
    count(DISTINCT nameorig) AS senders, count(*) FILTER (isfraud = 1) AS fraud_rows,
    fraud_rows / nullif(row_count, 0) AS fraud_share
FROM (SELECT unnest(range(24))::INT AS transaction_hour)
LEFT JOIN (${enriched_transactions}) USING (transaction_hour)
GROUP BY transaction_hour
