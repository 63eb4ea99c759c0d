(amount > 0 AND step >= 0
 AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
 AND trim(nameorig, ' ') <> '' AND trim(namedest, ' ') <> '')
