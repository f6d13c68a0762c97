SELECT state, txn_type, CAST(total AS DECIMAL(28,2)) AS total,
  CASE WHEN sum(total) OVER (PARTITION BY state) <> 0
       THEN CAST(total AS DOUBLE) * 100.0 / CAST(sum(total) OVER (PARTITION BY state) AS DOUBLE) END AS share_pct
FROM (SELECT b.state, t.txn_type, sum(t.amount) AS total
      FROM transactions t JOIN branches b ON t.branch_code = b.branch_code
      WHERE t.txn_type IS NOT NULL AND t.amount IS NOT NULL GROUP BY 1, 2)
