vals AS (SELECT CAST(count(*) AS DOUBLE) AS v FROM transactions GROUP BY txn_type),
bounds AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                  CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
edges AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 3 AS blo, CASE WHEN i = 3 THEN hi ELSE lo + i * (hi - lo) / 3 END AS bhi
          FROM bounds, range(1, 4) AS r(i))
SELECT CAST(e.bin AS INTEGER) AS bin,
  CASE e.bin WHEN 1 THEN 'Low' WHEN 2 THEN 'Middle' ELSE 'High' END || ' (' || CAST(CAST(round_even(e.blo, 0) AS BIGINT) AS VARCHAR)
    || '-' || CAST(CAST(round_even(e.bhi, 0) AS BIGINT) AS VARCHAR) || ')' AS label,
  e.blo AS lo, e.bhi AS hi,
  CAST(count(v.v) AS BIGINT) AS n
FROM edges e LEFT JOIN vals v ON v.v >= e.blo AND (v.v < e.bhi OR (e.bin = 3 AND v.v <= e.bhi))
GROUP BY e.bin, e.blo, e.bhi
