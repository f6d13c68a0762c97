SELECT 'gender' AS attribute, CAST(gender AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY gender
UNION ALL
SELECT 'married' AS attribute, CAST(married AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY married
UNION ALL
SELECT 'dependents' AS attribute, CAST(dependents AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY dependents
UNION ALL
SELECT 'education' AS attribute, CAST(education AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY education
UNION ALL
SELECT 'self_employed' AS attribute, CAST(self_employed AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY self_employed
UNION ALL
SELECT 'credit_history' AS attribute, CAST(credit_history AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY credit_history
UNION ALL
SELECT 'property_area' AS attribute, CAST(property_area AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY property_area
UNION ALL
SELECT 'income' AS attribute, CAST(income AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE status = 'Y') AS BIGINT) AS n_approved,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE status = 'Y') / count(*) AS approval_pct
FROM loans GROUP BY income
