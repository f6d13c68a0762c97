SELECT txn_date, txn_type, CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM transactions_arrival
WHERE txn_date IS NOT NULL AND ingested_at < CAST(txn_date + INTERVAL 4 DAY AS TIMESTAMP)
GROUP BY txn_date, txn_type
