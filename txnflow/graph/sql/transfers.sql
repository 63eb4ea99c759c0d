SELECT id, nameorig AS src, namedest AS dst, step, amount, isfraud = 1 AS fraud
FROM (${valid_transactions})
WHERE type = 'TRANSFER'
