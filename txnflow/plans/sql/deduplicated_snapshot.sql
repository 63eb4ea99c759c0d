SELECT *, count(*) OVER same_transaction AS copies
FROM (${enriched_transactions})
WINDOW same_transaction AS (PARTITION BY ${business_columns})
QUALIFY id = min(id) OVER same_transaction
