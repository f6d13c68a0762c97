home AS (SELECT DISTINCT ssn, first_value(state) OVER (PARTITION BY ssn ORDER BY last_updated DESC NULLS LAST, state NULLS FIRST) AS state FROM customers),
site AS (SELECT DISTINCT branch_code, first_value(state) OVER (PARTITION BY branch_code ORDER BY last_updated DESC NULLS LAST, state NULLS FIRST) AS state FROM branches)
SELECT h.state AS home_state, s.state AS branch_state, count(*) AS n, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total
FROM transactions t JOIN home h ON h.ssn = t.ssn JOIN site s ON s.branch_code = t.branch_code
WHERE t.txn_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' GROUP BY 1, 2
