SELECT account,
    count(*) FILTER (side = 'orig') AS orig_rows,
    coalesce(sum(amount) FILTER (side = 'orig'), 0) AS orig_amount,
    count(*) FILTER (side = 'dest') AS dest_rows,
    coalesce(sum(amount) FILTER (side = 'dest'), 0) AS dest_amount,
    sum(new_balance) - sum(old_balance) AS balance_change,
    count(DISTINCT counterparty) FILTER (counterparty <> account) AS counterparties,
    min(step) AS first_step, max(step) AS last_step
FROM (${account_legs})
GROUP BY account
