SELECT account, (step // 24)::BIGINT AS transaction_day, count(*) AS leg_count,
    first(old_balance ORDER BY step, id, leg) AS opening_balance,
    last(new_balance ORDER BY step, id, leg) AS closing_balance,
    least(min(old_balance), min(new_balance)) AS lowest_balance
FROM (${account_legs})
GROUP BY ALL
