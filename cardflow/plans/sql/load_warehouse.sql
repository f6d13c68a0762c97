SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'branches', CAST(count(*) AS BIGINT) FROM branches
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM transactions
UNION ALL SELECT 'loans', CAST(count(*) AS BIGINT) FROM loans
