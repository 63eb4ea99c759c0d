SELECT id, side, account, signed_amount AS expected_change,
       (new_balance::DECIMAL(19, 2) - old_balance)::DECIMAL(19, 2) AS balance_change,
       balance_change - signed_amount AS discrepancy
FROM (${account_legs})
WHERE NOT (old_balance = 0 AND new_balance = 0) AND discrepancy <> 0
