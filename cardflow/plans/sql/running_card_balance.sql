SELECT card_no, txn_date, txn_id, amount,
  CAST(sum(amount) OVER (PARTITION BY card_no, year(txn_date), month(txn_date) ORDER BY txn_date, txn_id) AS DECIMAL(28,2)) AS running_total
FROM transactions WHERE card_no IS NOT NULL AND txn_date IS NOT NULL
