SELECT id, amount, amount_category FROM (${enriched_transactions})
