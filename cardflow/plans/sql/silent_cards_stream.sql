uses AS (SELECT DISTINCT card_no, txn_date FROM transactions_arrival
         WHERE card_no IS NOT NULL AND txn_date IS NOT NULL AND ingested_at < CAST(txn_date + INTERVAL 4 DAY AS TIMESTAMP)),
following AS (SELECT *, lead(txn_date) OVER (PARTITION BY card_no ORDER BY txn_date) AS later FROM uses)
SELECT card_no, txn_date AS last_used, CAST(txn_date + INTERVAL 90 DAY AS DATE) AS silent_on FROM following
WHERE (later IS NULL OR later > txn_date + INTERVAL 90 DAY)
  AND (SELECT timezone('UTC', max(ingested_at)) FROM card_transactions) >= CAST(txn_date + INTERVAL 94 DAY AS TIMESTAMP)
