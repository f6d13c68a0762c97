landed AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS d, transaction_id FROM card_transactions),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS landed_on FROM landed),
kept AS (SELECT *, CAST(ingested_at AS DATE) AS d FROM transactions_arrival),
first_seen AS (SELECT txn_id, min(d) AS first_day FROM kept GROUP BY txn_id),
rows_of AS (SELECT d, count(*) AS n_rows, count(*) FILTER (transaction_id IS NULL) AS n_no_id FROM landed GROUP BY d),
ids_of AS (
  SELECT d, count(DISTINCT txn_id) AS n_ids, count(DISTINCT txn_id) FILTER (first_day < d) AS n_resent,
    count(*) FILTER (txn_date IS NULL) AS n_no_date, count(*) FILTER (amount IS NULL) AS n_no_amount, sum(amount) AS total
  FROM kept JOIN first_seen USING (txn_id) GROUP BY d
)
SELECT landed_on, coalesce(n_rows, 0) AS n_rows, coalesce(n_no_id, 0) AS n_no_id, coalesce(n_ids, 0) AS n_ids,
  coalesce(n_resent, 0) AS n_resent, coalesce(n_no_date, 0) AS n_no_date, coalesce(n_no_amount, 0) AS n_no_amount,
  CAST(total AS DECIMAL(28,2)) AS total
FROM days LEFT JOIN rows_of r ON r.d = landed_on LEFT JOIN ids_of i ON i.d = landed_on
