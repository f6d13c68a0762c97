SELECT ssn, CAST(count(*) AS BIGINT) AS n FROM customers GROUP BY ssn HAVING count(*) > 1
