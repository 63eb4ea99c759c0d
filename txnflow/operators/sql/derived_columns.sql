(newbalanceorig::DECIMAL(19, 2) - oldbalanceorg)::DECIMAL(19, 2) AS balance_change_orig,
(newbalancedest::DECIMAL(19, 2) - oldbalancedest)::DECIMAL(19, 2) AS balance_change_dest,
step % 24 AS transaction_hour,
(step // 24)::BIGINT AS transaction_day,
CASE WHEN amount < 1000 THEN 'Small' WHEN amount < 10000 THEN 'Medium'
     WHEN amount < 200000 THEN 'Large' ELSE 'Massive' END AS amount_category
