firsts AS (
  SELECT ssn, min(date_trunc('month', txn_date)) AS cohort FROM transactions
  WHERE ssn IS NOT NULL AND txn_date IS NOT NULL GROUP BY ssn
)
SELECT CAST(year(f.cohort) AS INTEGER) AS cohort_year, CAST(month(f.cohort) AS INTEGER) AS cohort_month,
  CAST(year(t.txn_date) AS INTEGER) AS year, CAST(month(t.txn_date) AS INTEGER) AS month,
  CAST(count(DISTINCT t.ssn) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS n,
  CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM transactions t JOIN firsts f ON f.ssn = t.ssn
WHERE t.txn_date IS NOT NULL
GROUP BY 1, 2, 3, 4
