mt AS (SELECT CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month, txn_type,
  CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM transactions WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT txn_type, year, month, total, year * 12 + month AS idx FROM mt WHERE txn_type IS NOT NULL AND total IS NOT NULL)
SELECT a.txn_type, a.year, a.month, a.total, b.total AS prev_total,
  CASE WHEN b.total IS NOT NULL AND b.total <> 0
       THEN CAST(100.0 AS DOUBLE) * (CAST(a.total AS DOUBLE) - CAST(b.total AS DOUBLE)) / CAST(b.total AS DOUBLE) END AS change_pct
FROM r a LEFT JOIN r b ON a.txn_type = b.txn_type AND b.idx = a.idx - 1
