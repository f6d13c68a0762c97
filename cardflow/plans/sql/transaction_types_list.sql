SELECT DISTINCT txn_type FROM transactions WHERE txn_type IS NOT NULL
