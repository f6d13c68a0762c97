home AS (SELECT DISTINCT ssn, first_value(state) OVER (PARTITION BY ssn ORDER BY last_updated DESC NULLS LAST, state NULLS FIRST) AS state FROM customers)
SELECT h.state, CAST(year(t.txn_date) AS INTEGER) AS year, CAST(month(t.txn_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS n, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM transactions t JOIN home h ON h.ssn = t.ssn WHERE t.txn_date IS NOT NULL GROUP BY 1, 2, 3
