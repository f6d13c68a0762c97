bstate AS (SELECT DISTINCT branch_code, first_value(state) OVER (PARTITION BY branch_code ORDER BY last_updated DESC NULLS LAST, state NULLS FIRST) AS state FROM branches)
SELECT CAST(rank AS INTEGER) AS rank, x.branch_code, s.state, x.n, CAST(x.total AS DECIMAL(28,2)) AS total FROM (
  SELECT branch_code, CAST(count(*) AS BIGINT) AS n, sum(amount) AS total,
    row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, branch_code) AS rank
  FROM transactions WHERE branch_code IS NOT NULL GROUP BY branch_code) x
LEFT JOIN bstate s ON s.branch_code = x.branch_code WHERE rank <= 10 ORDER BY rank
