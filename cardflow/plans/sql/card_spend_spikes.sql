daily AS (
  SELECT card_no, txn_date, sum(amount) AS day_total FROM transactions
  WHERE card_no IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY card_no, txn_date
),
scored AS (
  SELECT card_no, txn_date, day_total,
    CAST(coalesce(sum(day_total) OVER (PARTITION BY card_no ORDER BY txn_date
         RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS DOUBLE) / 30.0 AS trailing_avg,
    count(*) OVER (PARTITION BY card_no ORDER BY txn_date
         RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS active_days
  FROM daily
)
SELECT card_no, txn_date, CAST(day_total AS DECIMAL(28,2)) AS day_total, trailing_avg,
  CAST(day_total AS DOUBLE) / trailing_avg AS ratio
FROM scored WHERE trailing_avg > 0 AND active_days >= 5 AND CAST(day_total AS DOUBLE) > 3.0 * trailing_avg
