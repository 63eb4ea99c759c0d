SELECT coalesce(v.type, 'ALL') AS type, coalesce(v.amount_category, 'ALL') AS amount_category,
    count(*) AS row_count, coalesce(sum(amount), 0) AS total_amount,
    count(*) FILTER (isfraud = 1) AS fraud_rows,
    coalesce(sum(amount) FILTER (isfraud = 1), 0) AS fraud_amount
FROM (${enriched_transactions}) v
GROUP BY CUBE (v.type, v.amount_category)
