SELECT txn_type, CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM transactions GROUP BY txn_type
