SELECT transaction_day,
    (row_number() OVER (PARTITION BY transaction_day ORDER BY sum(amount) DESC, namedest))::INT
        AS list_no,
    namedest, count(*) AS row_count, sum(amount) AS total_amount,
    sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY transaction_day))::DOUBLE AS day_share
FROM (${enriched_transactions})
GROUP BY transaction_day, namedest
QUALIFY list_no <= 10
