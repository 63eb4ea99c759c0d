SELECT *, ${derived_columns} FROM staged_transactions WHERE ${is_valid}
