SELECT DISTINCT b.state, coalesce(s.state_name, b.state) AS state_name
FROM transactions t JOIN branches b ON t.branch_code = b.branch_code LEFT JOIN state_names s ON s.state_code = b.state
WHERE b.state IS NOT NULL
