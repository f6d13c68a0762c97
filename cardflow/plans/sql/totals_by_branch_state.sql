SELECT b.state, coalesce(s.state_name, b.state) AS state_name, CAST(count(*) AS BIGINT) AS n,
  CAST(sum(t.amount) AS DECIMAL(28,2)) AS total, format('{:,.2f}', CAST(sum(t.amount) AS DOUBLE)) AS total_text
FROM transactions t JOIN branches b ON t.branch_code = b.branch_code LEFT JOIN state_names s ON s.state_code = b.state
WHERE contains(b.state, 'L') GROUP BY b.state, s.state_name
