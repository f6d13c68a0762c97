counts AS (SELECT coalesce(s.state_name, c.state) AS state_name, CAST(count(*) AS BIGINT) AS n
            FROM customers c LEFT JOIN state_names s ON s.state_code = c.state GROUP BY c.state, s.state_name),
b AS (SELECT min(n) AS lo, max(n) AS hi FROM counts),
t AS (SELECT lo AS t0, lo + (hi - lo) // 3 AS t1, lo + (2 * (hi - lo)) // 3 AS t2, hi + 1 AS t3 FROM b)
SELECT c.state_name, c.n,
  CASE WHEN c.n >= t0 AND c.n < t1 THEN 'LOW' WHEN c.n >= t1 AND c.n < t2 THEN 'MIDDLE' WHEN c.n >= t2 AND c.n < t3 THEN 'HIGH' END AS tier,
  CAST(CASE WHEN c.n >= t0 AND c.n < t1 THEN t0 WHEN c.n >= t1 AND c.n < t2 THEN t1 WHEN c.n >= t2 AND c.n < t3 THEN t2 END AS BIGINT) AS lo,
  CAST(CASE WHEN c.n >= t0 AND c.n < t1 THEN t1 WHEN c.n >= t1 AND c.n < t2 THEN t2 WHEN c.n >= t2 AND c.n < t3 THEN t3 END AS BIGINT) AS hi
FROM counts c, t
UNION ALL
SELECT s.state_name, NULL, NULL, NULL, NULL FROM state_names s
WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.state_name = s.state_name)
