SELECT 'Approved' AS category,
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE self_employed = 'Yes' AND status = 'Y') / nullif(count(*) FILTER (WHERE self_employed = 'Yes'), 0) AS pct
FROM loans
UNION ALL
SELECT 'Not approved',
  CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE self_employed = 'Yes' AND status = 'N') / nullif(count(*) FILTER (WHERE self_employed = 'Yes'), 0)
FROM loans
