WITH valid AS (${valid_transactions})
SELECT c.id AS cash_out_id, t.id AS transfer_id, t.nameorig AS source_account,
       c.nameorig AS account, c.amount, c.step - t.step AS steps_between
FROM valid c JOIN valid t ON t.namedest = c.nameorig AND t.amount = c.amount
WHERE c.type = 'CASH_OUT' AND t.type = 'TRANSFER' AND steps_between BETWEEN 0 AND 24
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY t.step DESC, t.id DESC) = 1
