SELECT txn_id, txn_date, ingested_at, lag_days FROM (
  SELECT txn_id, txn_date, ingested_at, CAST(date_diff('day', txn_date, CAST(ingested_at AS DATE)) AS INTEGER) AS lag_days
  FROM transactions_arrival WHERE txn_date IS NOT NULL AND ingested_at IS NOT NULL) WHERE lag_days > 3
