SELECT branch_code, CAST(count(*) AS BIGINT) AS n FROM branches GROUP BY branch_code HAVING count(*) > 1
