SELECT id, step, amount, 0 AS leg, 'orig' AS side, nameorig AS account, namedest AS counterparty,
       oldbalanceorg AS old_balance, newbalanceorig AS new_balance,
       CASE WHEN type = 'CASH_IN' THEN amount ELSE -amount END AS signed_amount
FROM (${valid_transactions})
UNION ALL
SELECT id, step, amount, 1, 'dest', namedest, nameorig, oldbalancedest, newbalancedest,
       CASE WHEN type = 'CASH_IN' THEN -amount ELSE amount END
FROM (${valid_transactions})
