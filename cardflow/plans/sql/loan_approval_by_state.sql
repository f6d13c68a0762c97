home AS (SELECT DISTINCT ssn, first_value(state) OVER (PARTITION BY ssn ORDER BY last_updated DESC NULLS LAST, state NULLS FIRST) AS state FROM customers),
who AS (SELECT DISTINCT application_id, ssn FROM loan_applicants)
SELECT h.state AS home_state, count(*) AS n, count(*) FILTER (l.status = 'Y') AS n_approved,
  100.0::DOUBLE * count(*) FILTER (l.status = 'Y') / count(*) AS approval_pct
FROM loans l LEFT JOIN who w ON w.application_id = l.application_id LEFT JOIN home h ON h.ssn = w.ssn GROUP BY 1
