SELECT * FROM staged_transactions WHERE ${is_valid}
