SELECT account, row_number() OVER entries AS entry_no, id, side, step, signed_amount,
       sum(signed_amount) OVER entries AS running_net, new_balance AS reported_balance
FROM (${account_legs})
WINDOW entries AS (PARTITION BY account ORDER BY step, id, leg)
