SELECT c.zip, CAST(year(t.txn_date) AS INTEGER) AS year, CAST(month(t.txn_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS n
FROM transactions t JOIN customers c ON t.ssn = c.ssn WHERE c.zip IS NOT NULL AND t.txn_date IS NOT NULL GROUP BY 1, 2, 3
