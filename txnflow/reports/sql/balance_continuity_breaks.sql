SELECT id, side, account, step, lag(id) OVER entries AS previous_id,
       lag(new_balance) OVER entries AS previous_balance, old_balance,
       (old_balance::DECIMAL(19, 2) - previous_balance)::DECIMAL(19, 2) AS gap
FROM (${account_legs})
WINDOW entries AS (PARTITION BY account ORDER BY step, id, leg)
QUALIFY gap <> 0
