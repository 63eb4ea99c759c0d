SELECT {'row_id': row_id, 'export_id': export_id} AS row_key, * FROM raw_transactions
