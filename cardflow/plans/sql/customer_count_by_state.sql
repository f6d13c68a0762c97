SELECT coalesce(s.state_name, c.state) AS state_name, CAST(count(*) AS BIGINT) AS n
FROM customers c LEFT JOIN state_names s ON s.state_code = c.state GROUP BY c.state, s.state_name ORDER BY n DESC, state_name NULLS FIRST
