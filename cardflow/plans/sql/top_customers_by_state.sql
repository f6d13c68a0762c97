SELECT state, CAST(rank AS INTEGER) AS rank, ssn, CAST(total AS DECIMAL(28,2)) AS total FROM (
  SELECT p.state, p.ssn, t.total, row_number() OVER (PARTITION BY p.state ORDER BY t.total DESC, p.ssn) AS rank
  FROM (SELECT DISTINCT state, ssn FROM customers) p
  JOIN (SELECT ssn, sum(amount) AS total FROM transactions WHERE ssn IS NOT NULL GROUP BY ssn HAVING sum(amount) IS NOT NULL) t
    ON p.ssn = t.ssn) WHERE rank <= 3
