SELECT card_no, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS n, CAST(round(sum(amount), 2) AS DECIMAL(28,2)) AS monthly_bill
FROM transactions WHERE card_no IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2, 3
