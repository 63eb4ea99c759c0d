SELECT batch_id, count(*) AS rows_read, count(*) FILTER (${is_valid}) AS rows_valid,
    count(*) FILTER (amount <= 0) AS bad_amount,
    count(*) FILTER (step < 0) AS bad_step,
    count(*) FILTER (type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')) AS bad_type,
    count(*) FILTER (trim(nameorig, ' ') = '') AS bad_nameorig,
    count(*) FILTER (trim(namedest, ' ') = '') AS bad_namedest
FROM staged_transactions
GROUP BY batch_id
