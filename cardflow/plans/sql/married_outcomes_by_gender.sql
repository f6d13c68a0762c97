SELECT 'Male' AS gender, 'N' AS status,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE gender = 'Male' AND married = 'Yes' AND status = 'N') / nullif(count(*), 0) AS pct FROM loans
UNION ALL
SELECT 'Male' AS gender, 'Y' AS status,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE gender = 'Male' AND married = 'Yes' AND status = 'Y') / nullif(count(*), 0) AS pct FROM loans
UNION ALL
SELECT 'Female' AS gender, 'N' AS status,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE gender = 'Female' AND married = 'Yes' AND status = 'N') / nullif(count(*), 0) AS pct FROM loans
UNION ALL
SELECT 'Female' AS gender, 'Y' AS status,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE gender = 'Female' AND married = 'Yes' AND status = 'Y') / nullif(count(*), 0) AS pct FROM loans
