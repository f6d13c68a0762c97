vals AS (SELECT CAST(amount AS DOUBLE) AS v FROM transactions WHERE amount IS NOT NULL),
bounds AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                  CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
edges AS (SELECT i AS bin, lo + (i - 1) * (hi - lo) / 10 AS blo, CASE WHEN i = 10 THEN hi ELSE lo + i * (hi - lo) / 10 END AS bhi
          FROM bounds, range(1, 11) AS r(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.blo AS lo, e.bhi AS hi, CAST(count(v.v) AS BIGINT) AS n
FROM edges e LEFT JOIN vals v ON v.v >= e.blo AND (v.v < e.bhi OR (e.bin = 10 AND v.v <= e.bhi))
GROUP BY e.bin, e.blo, e.bhi
