SELECT txn_type, branch_code, CAST(total AS DECIMAL(28,2)) AS total,
  CAST(dense_rank() OVER (PARTITION BY txn_type ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT txn_type, branch_code, sum(amount) AS total FROM transactions
      WHERE txn_type IS NOT NULL AND branch_code IS NOT NULL GROUP BY 1, 2)
