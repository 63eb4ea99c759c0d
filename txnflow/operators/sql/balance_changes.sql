SELECT id, balance_change_orig, balance_change_dest
FROM (SELECT id, ${derived_columns} FROM staged_transactions)
