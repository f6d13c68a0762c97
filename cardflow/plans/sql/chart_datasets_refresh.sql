SELECT 'transaction_count_by_type' AS dataset, CAST(count(DISTINCT coalesce(txn_type, chr(0) || 'null')) AS BIGINT) AS row_count FROM transactions
UNION ALL SELECT 'customer_count_by_state', CAST(count(DISTINCT coalesce(state, chr(0) || 'null')) AS BIGINT) FROM customers
UNION ALL SELECT 'top_customers', CAST(least(10, count(*)) AS BIGINT) FROM customers c WHERE EXISTS (SELECT 1 FROM transactions t WHERE t.ssn = c.ssn)
UNION ALL SELECT 'self_employed_approval', CAST(2 AS BIGINT)
UNION ALL SELECT 'married_outcomes_by_gender', CAST(4 AS BIGINT)
UNION ALL SELECT 'top_months', CAST(least(3, count(DISTINCT month(txn_date))) AS BIGINT) FROM transactions WHERE txn_date IS NOT NULL
UNION ALL SELECT 'branch_totals_for_type', CAST(count(DISTINCT coalesce(CAST(branch_code AS VARCHAR), 'null')) AS BIGINT) FROM transactions WHERE txn_type = 'Healthcare'
