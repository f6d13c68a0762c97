SELECT CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month, txn_type,
  CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM transactions WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3
