SELECT id, step, transaction_hour, transaction_day FROM (${enriched_transactions})
