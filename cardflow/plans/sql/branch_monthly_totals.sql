bstate AS (SELECT DISTINCT branch_code, first_value(state) OVER (PARTITION BY branch_code ORDER BY last_updated DESC NULLS LAST, state NULLS FIRST) AS state FROM branches)
SELECT t.branch_code, CAST(year(t.txn_date) AS INTEGER) AS year, CAST(month(t.txn_date) AS INTEGER) AS month, s.state,
  CAST(count(*) AS BIGINT) AS n, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM transactions t LEFT JOIN bstate s ON s.branch_code = t.branch_code
WHERE t.branch_code IS NOT NULL AND t.txn_date IS NOT NULL GROUP BY 1, 2, 3, 4
