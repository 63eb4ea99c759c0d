SELECT *, concat_ws(',',
    CASE WHEN amount <= 0 THEN 'amount' END,
    CASE WHEN step < 0 THEN 'step' END,
    CASE WHEN type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'type' END,
    CASE WHEN trim(nameorig, ' ') = '' THEN 'nameorig' END,
    CASE WHEN trim(namedest, ' ') = '' THEN 'namedest' END) AS reasons
FROM staged_transactions
WHERE NOT ${is_valid}
