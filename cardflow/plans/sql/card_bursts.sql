days AS (SELECT card_no, txn_date, count(*) AS c, sum(amount) AS s FROM transactions
         WHERE card_no IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
gaps AS (SELECT *, CASE WHEN txn_date - lag(txn_date) OVER (PARTITION BY card_no ORDER BY txn_date) <= 7 THEN 0 ELSE 1 END AS fresh FROM days),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY card_no ORDER BY txn_date) AS run FROM gaps)
SELECT card_no, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS active_days, CAST(sum(c) AS BIGINT) AS n,
  CAST(sum(s) AS DECIMAL(28,2)) AS total
FROM runs GROUP BY card_no, run
