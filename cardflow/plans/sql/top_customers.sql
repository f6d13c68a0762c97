SELECT CAST(rank AS INTEGER) AS rank, ssn, customer_name, CAST(total AS DECIMAL(28,2)) AS total FROM (
  SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, ssn, customer_name NULLS FIRST) AS rank, ssn, customer_name, total
  FROM (SELECT t.ssn, c.first_name || chr(10) || c.middle_name || chr(10) || c.last_name AS customer_name, t.total
        FROM (SELECT ssn, sum(amount) AS total FROM transactions WHERE ssn IS NOT NULL GROUP BY ssn) t
        JOIN customers c ON t.ssn = c.ssn)
) WHERE rank <= 10 ORDER BY rank DESC
