SELECT branch_code, CAST(total AS DECIMAL(28,2)) AS total,
  row_number() OVER (ORDER BY total DESC NULLS LAST, branch_code NULLS LAST) = 1 AS is_top
FROM (SELECT branch_code, sum(amount) AS total FROM transactions WHERE txn_type = 'Healthcare' GROUP BY branch_code)
ORDER BY total DESC NULLS LAST, branch_code NULLS LAST
